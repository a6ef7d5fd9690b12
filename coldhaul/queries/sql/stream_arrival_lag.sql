SELECT date_trunc('hour', recibido) AS hour_start,
       CASE WHEN lag IS NULL THEN 'untimed' WHEN lag < 0 THEN 'ahead' WHEN lag <= 60 THEN 'live'
            WHEN lag <= 3600 THEN 'delayed' WHEN lag <= 86400 THEN 'late'
            ELSE 'expired' END AS band,
       count(*) AS messages, avg(lag) AS mean_lag, max(lag) AS max_lag
FROM (SELECT recibido, epoch(recibido - timestamp) AS lag FROM payloads)
GROUP BY ALL
