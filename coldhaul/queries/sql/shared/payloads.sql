-- The readable records with their typed payload.
SELECT *, as_time(time_text) AS timestamp, coalesce(evento = 'TEMP_CRITICA', false) AS critical,
       CASE WHEN temperatura BETWEEN -60 AND 60 THEN temperatura END AS valid_temp
FROM (SELECT *, payload_string(vehiculo) AS vehiculo, payload_string(timestamp) AS time_text,
             payload_string(evento) AS evento, payload_number(latitud)::DOUBLE AS latitud,
             payload_number(longitud)::DOUBLE AS longitud,
             payload_number(temperatura)::DOUBLE AS temperatura,
             list_has_all(json_keys(payload),
                          ['vehiculo', 'timestamp', 'temperatura', 'latitud', 'longitud'])
                 AS complete
      FROM messages
      WHERE payload IS NOT NULL)
