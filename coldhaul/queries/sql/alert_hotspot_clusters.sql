WITH RECURSIVE dense AS (
    SELECT floor(latitud * 500)::INT AS cell_lat, floor(longitud * 500)::INT AS cell_lon,
           count(*) AS alerts
    FROM readings
    WHERE critical AND placed
    GROUP BY cell_lat, cell_lon
    QUALIFY count(*) > avg(count(*)) OVER ()
), touching AS (
    SELECT [a.cell_lat, a.cell_lon] AS cell, [b.cell_lat, b.cell_lon] AS neighbour
    FROM dense AS a
    JOIN dense AS b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
), reached AS (
    SELECT cell, cell AS origin FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell)
)
SELECT cell_lat, cell_lon, alerts, anchor[1] AS anchor_lat, anchor[2] AS anchor_lon,
       count(*) OVER (PARTITION BY anchor) AS hotspot_cells,
       sum(alerts) OVER (PARTITION BY anchor)::BIGINT AS hotspot_alerts
FROM dense
JOIN (SELECT cell, min(origin) AS anchor FROM reached GROUP BY cell) ON cell = [cell_lat, cell_lon]
