WITH flagged AS (
    SELECT vehiculo, timestamp, valid_temp,
           timestamp > lag(timestamp) OVER (PARTITION BY vehiculo ORDER BY timestamp)
                       + INTERVAL 15 MINUTE AS after_pause
    FROM streamed_alerts
    WHERE vehiculo IS NOT NULL AND timestamp BETWEEN recibido - INTERVAL 24 HOUR AND recibido
)
SELECT vehiculo, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS alerts,
       max(valid_temp) AS peak_temp
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY vehiculo ORDER BY timestamp) AS run
      FROM flagged)
GROUP BY vehiculo, run
