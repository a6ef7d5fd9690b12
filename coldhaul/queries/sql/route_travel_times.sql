WITH RECURSIVE cells AS (
    SELECT vehiculo, timestamp, [floor(latitud * 100)::INT, floor(longitud * 100)::INT] AS cell
    FROM points
), links AS (
    SELECT cell, target, floor(min(gap))::BIGINT AS toll
    FROM (SELECT cell, lead(cell) OVER in_order AS target,
                 epoch(lead(timestamp) OVER in_order - timestamp) AS gap
          FROM cells
          WINDOW in_order AS (PARTITION BY vehiculo ORDER BY timestamp))
    WHERE cell <> target AND gap BETWEEN 120 AND 600
    GROUP BY ALL
), best(cell, way) USING KEY (cell) AS (
    (SELECT cell, [0, 0]::BIGINT[] FROM cells GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 1)
    UNION ALL
    SELECT target, min([latest.way[1] + toll, latest.way[2] + 1]) AS offer
    FROM best AS latest
    JOIN links USING (cell)
    LEFT JOIN recurring.best AS known ON known.cell = target
    GROUP BY target, known.way
    HAVING known.way IS NULL OR offer < known.way
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, way[1] AS seconds, way[2]::INT AS hops FROM best
