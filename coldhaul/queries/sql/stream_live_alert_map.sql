SELECT vehiculo, count(*) OVER (PARTITION BY vehiculo) AS alerts, timestamp, latitud, longitud,
       temperatura
FROM streamed_alerts
WHERE vehiculo IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehiculo ORDER BY timestamp DESC NULLS LAST, id_sobre DESC, position DESC) = 1
