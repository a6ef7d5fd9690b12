-- Each vehicle's limit, found by trying every temperature against every reading.
WITH labelled AS (
    SELECT vehiculo, valid_temp, critical
    FROM readings
    WHERE vehiculo IS NOT NULL AND valid_temp IS NOT NULL AND evento IN ('OK', 'TEMP_CRITICA')
), tried AS (
    SELECT vehiculo, candidate, count(*) AS readings, count(*) FILTER (critical) AS alerts,
           count(*) FILTER (critical <> (valid_temp > candidate)) AS wrong
    FROM (SELECT DISTINCT vehiculo, valid_temp AS candidate FROM labelled)
    JOIN labelled USING (vehiculo)
    GROUP BY ALL
)
SELECT vehiculo, readings, alerts AS critical,
       if(alerts IN (0, readings), NULL, candidate) AS threshold,
       if(alerts IN (0, readings), NULL, wrong) AS errors
FROM tried
QUALIFY row_number() OVER (PARTITION BY vehiculo ORDER BY wrong, candidate) = 1
