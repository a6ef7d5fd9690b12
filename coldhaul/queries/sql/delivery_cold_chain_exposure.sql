SELECT h.*, count(r.timestamp) AS readings, count(*) FILTER (critical) AS alerts,
       min(valid_temp) AS min_temp, max(valid_temp) AS max_temp,
       CASE WHEN count(r.timestamp) = 0 THEN 'unmonitored'
            WHEN alerts > 0 THEN 'exposed' ELSE 'clean' END AS verdict
FROM handovers AS h
LEFT JOIN readings AS r
    ON r.vehiculo = h.vehiculo AND r.timestamp BETWEEN hora_real - INTERVAL 2 HOUR AND hora_real
GROUP BY id_pedido, h.vehiculo, hora_real
