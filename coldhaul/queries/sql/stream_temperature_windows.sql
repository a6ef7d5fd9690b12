SELECT vehiculo, window_start, count(*) AS readings, count(*) FILTER (critical) AS critical,
       avg(valid_temp) AS mean_temp, max(valid_temp) AS max_temp
FROM (SELECT vehiculo, critical, valid_temp,
             time_bucket(INTERVAL 10 MINUTE, timestamp) - to_minutes(unnest([0, 10, 20]))
                 AS window_start
      FROM payloads
      WHERE vehiculo IS NOT NULL AND timestamp BETWEEN recibido - INTERVAL 24 HOUR AND recibido)
GROUP BY vehiculo, window_start
