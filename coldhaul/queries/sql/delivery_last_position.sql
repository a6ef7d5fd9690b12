SELECT h.*, p.timestamp AS fix_time, latitud, longitud,
       epoch(hora_real - p.timestamp) AS age_seconds, coalesce(age_seconds <= 600, false) AS fresh
FROM handovers AS h
ASOF LEFT JOIN points AS p ON p.vehiculo = h.vehiculo AND p.timestamp <= hora_real
