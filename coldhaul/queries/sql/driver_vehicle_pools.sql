WITH RECURSIVE links AS (
    SELECT DISTINCT conductor, vehiculo
    FROM entregas
    WHERE conductor IS NOT NULL AND vehiculo IS NOT NULL
), reached AS (
    SELECT vehiculo, vehiculo AS origin FROM links
    UNION
    SELECT other.vehiculo, origin
    FROM reached
    JOIN links USING (vehiculo)
    JOIN links AS other USING (conductor)
), members AS (
    SELECT kind, member, min(origin) AS pool
    FROM (SELECT * FROM links JOIN reached USING (vehiculo))
    UNPIVOT (member FOR kind IN (conductor, vehiculo))
    GROUP BY ALL
)
SELECT *, count(*) FILTER (kind = 'conductor') OVER (PARTITION BY pool) AS pool_drivers,
       count(*) FILTER (kind = 'vehiculo') OVER (PARTITION BY pool) AS pool_vehicles
FROM members
