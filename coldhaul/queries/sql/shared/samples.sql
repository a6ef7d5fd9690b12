SELECT vehiculo, timestamp, max(valid_temp) AS temperatura,
       lead(timestamp) OVER in_order AS next_time,
       lead(max(valid_temp)) OVER in_order AS next_temp
FROM readings
WHERE vehiculo IS NOT NULL AND timestamp IS NOT NULL AND valid_temp IS NOT NULL
GROUP BY vehiculo, timestamp
WINDOW in_order AS (PARTITION BY vehiculo ORDER BY timestamp)
