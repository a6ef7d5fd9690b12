SELECT date_trunc('week', timestamp)::DATE AS week, floor(latitud * 100)::INT AS cell_lat,
       floor(longitud * 100)::INT AS cell_lon, count(*) AS readings,
       count(*) FILTER (critical) AS alerts, avg(critical::INT) AS alert_rate,
       count(DISTINCT vehiculo) FILTER (critical) AS vehicles,
       max(valid_temp) FILTER (critical) AS max_temp
FROM readings
WHERE timestamp IS NOT NULL AND placed
GROUP BY ALL
HAVING bool_or(critical)
