SELECT vehiculo, count(copies) AS readings, count(*) FILTER (critical) AS alerts,
       max(timestamp) AS last_reading, count(*) - count(copies) AS deliveries,
       count(hora_real) AS completed, count(DISTINCT conductor) AS drivers
FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM deliveries)
WHERE vehiculo IS NOT NULL
GROUP BY vehiculo
