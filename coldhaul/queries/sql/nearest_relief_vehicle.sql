WITH usable AS (
    SELECT * FROM readings WHERE vehiculo IS NOT NULL AND timestamp IS NOT NULL AND placed
), alerts AS (
    SELECT * FROM usable
    WHERE critical
    QUALIFY row_number() OVER (PARTITION BY vehiculo, timestamp ORDER BY latitud, longitud) = 1
), nearest AS (
    SELECT a.vehiculo, a.timestamp, o.vehiculo AS relief_vehicle,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(o.latitud - a.latitud) / 2) ^ 2
               + cos(radians(a.latitud)) * cos(radians(o.latitud))
                 * sin(radians(o.longitud - a.longitud) / 2) ^ 2))))::INT AS distance_m
    FROM alerts AS a
    JOIN usable AS o ON o.timestamp BETWEEN a.timestamp - INTERVAL 5 MINUTE AND a.timestamp
    WHERE o.evento = 'OK' AND o.vehiculo <> a.vehiculo AND distance_m <= 2000
    QUALIFY row_number() OVER (
        PARTITION BY a.vehiculo, a.timestamp ORDER BY distance_m, o.vehiculo) = 1
)
SELECT vehiculo, timestamp, relief_vehicle, distance_m
FROM alerts
LEFT JOIN nearest USING (vehiculo, timestamp)
