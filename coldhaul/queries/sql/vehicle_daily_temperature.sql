SELECT vehiculo, timestamp::DATE AS day, count(*) AS samples, sum(weight) AS covered_seconds,
       min(temperatura) AS min_temp, max(temperatura) AS max_temp,
       sum(weight * temperatura) / sum(weight) AS mean_temp,
       10000 / -ln(sum(weight * exp(-10000 / (temperatura + 273.15))) / sum(weight)) - 273.15
           AS kinetic_temp
FROM (SELECT *, least(epoch(next_time - timestamp), 600) AS weight FROM samples)
GROUP BY ALL
