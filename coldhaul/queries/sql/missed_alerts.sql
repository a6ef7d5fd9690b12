SELECT vehiculo, timestamp, latitud, longitud, temperatura, evento, threshold,
       CASE WHEN upper(trim(evento)) = 'TEMP_CRITICA' THEN 'misspelt_label'
            WHEN valid_temp > threshold THEN 'over_limit' END AS cause
FROM readings AS r
LEFT JOIN thresholds USING (vehiculo)
WHERE NOT r.critical AND cause IS NOT NULL
