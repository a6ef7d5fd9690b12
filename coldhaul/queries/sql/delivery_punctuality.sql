SELECT zona, month, planned, n AS completed, on_time_rate, mean_delay,
       delays[(n + 1) // 2] AS p50_delay, delays[(19 * n + 19) // 20] AS p95_delay
FROM (SELECT zona, month_of(hora_programada) AS month, count(*) AS planned, count(delay) AS n,
             avg((delay <= 0)::INT) AS on_time_rate, avg(delay) AS mean_delay,
             list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
      FROM (SELECT *, epoch(hora_real - hora_programada) / 60 AS delay FROM deliveries)
      WHERE hora_programada IS NOT NULL
      GROUP BY ALL)
