WITH grid AS (
    SELECT *, epoch(next_time - timestamp) AS gap,
           time_bucket(INTERVAL 5 MINUTE, timestamp) + to_minutes(unnest(range(0, 35, 5)))
               AS grid_time
    FROM samples
)
SELECT vehiculo, grid_time, temperatura, 0::DOUBLE AS gap_seconds
FROM grid
WHERE grid_time = timestamp
UNION ALL
SELECT vehiculo, grid_time,
       temperatura + (next_temp - temperatura) * (epoch(grid_time - timestamp) / gap), gap
FROM grid
WHERE grid_time > timestamp AND grid_time < next_time AND gap <= 1800
