WITH instants AS (
    SELECT vehiculo, timestamp, bool_or(critical) AS warm, max(valid_temp) AS peak
    FROM readings
    WHERE vehiculo IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), flagged AS (
    SELECT *, lead(timestamp) OVER in_order AS next_time,
           coalesce(lag(warm) OVER in_order
                    AND lag(timestamp) OVER in_order >= timestamp - INTERVAL 15 MINUTE, false)
               AS continues
    FROM instants
    WINDOW in_order AS (PARTITION BY vehiculo ORDER BY timestamp)
)
SELECT vehiculo, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS instants,
       max(peak) AS peak_temp,
       last(if(next_time <= timestamp + INTERVAL 15 MINUTE, next_time, NULL) ORDER BY timestamp)
           AS recovered
FROM (SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY vehiculo ORDER BY timestamp) AS run
      FROM flagged
      WHERE warm)
GROUP BY vehiculo, run
