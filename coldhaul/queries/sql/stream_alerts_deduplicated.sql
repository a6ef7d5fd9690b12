SELECT vehiculo, timestamp, temperatura, latitud, longitud, min(recibido) AS first_received,
       count(*) AS copies
FROM streamed_alerts
GROUP BY ALL
