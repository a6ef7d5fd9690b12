SELECT vehiculo, timestamp::DATE AS day, count(*) AS readings, sum(copies - 1)::BIGINT AS repeats,
       count(DISTINCT timestamp) FILTER (at_once > 1) AS conflicts,
       count(*) FILTER (NOT placed) AS bad_positions,
       count(*) - count(valid_temp) AS bad_temperatures,
       count(*) FILTER (coalesce(evento, '') NOT IN ('OK', 'TEMP_CRITICA')) AS bad_labels,
       count(valid_temp) >= 12 AND count(DISTINCT valid_temp) = 1 AS stuck
FROM (SELECT *, count(*) OVER (PARTITION BY vehiculo, timestamp) AS at_once FROM readings)
GROUP BY ALL
