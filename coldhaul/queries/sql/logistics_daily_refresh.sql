WITH attempts AS (
    SELECT DISTINCT nullif(id_pedido, '') AS id_pedido, hora_programada, hora_real,
           nullif(zona, '') AS zona, nullif(conductor, '') AS conductor,
           nullif(vehiculo, '') AS vehiculo
    FROM entregas
), sent AS (
    SELECT DISTINCT nullif(vehiculo, '') AS vehiculo, timestamp, nullif(evento, '') AS evento,
           [if(isfinite(x), x, NULL) FOR x IN [latitud, longitud, temperatura]] AS measures
    FROM sensores
), vehicles AS (
    SELECT vehiculo, count(*) AS readings, count(*) FILTER (evento = 'TEMP_CRITICA') AS alerts,
           max(timestamp) AS last_seen
    FROM sent
    GROUP BY vehiculo
)
SELECT id_pedido, count(*) OVER own AS attempts, min(hora_programada) OVER own AS promised,
       hora_real, zona, conductor, vehiculo,
       if(vehiculo IS NULL, NULL, coalesce(readings, 0)) AS readings,
       if(vehiculo IS NULL, NULL, coalesce(alerts, 0)) AS alerts, last_seen
FROM attempts LEFT JOIN vehicles USING (vehiculo)
WHERE id_pedido IS NOT NULL AND EXISTS (FROM sent)
WINDOW own AS (PARTITION BY id_pedido)
QUALIFY row_number() OVER (
    PARTITION BY id_pedido
    ORDER BY hora_real DESC NULLS LAST, hora_programada DESC NULLS LAST, vehiculo, conductor, zona
) = 1
