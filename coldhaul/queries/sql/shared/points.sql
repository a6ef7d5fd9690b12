SELECT vehiculo, timestamp, latitud, longitud
FROM readings
WHERE vehiculo IS NOT NULL AND timestamp IS NOT NULL AND placed
QUALIFY row_number() OVER (PARTITION BY vehiculo, timestamp ORDER BY latitud, longitud) = 1
