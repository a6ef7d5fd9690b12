-- The distinct telemetry rows, with their number of copies and what is plausible in them.
-- NaN is ruled out by name, as DuckDB settles range tests by Parquet statistics that omit it.
SELECT *, coalesce(evento = 'TEMP_CRITICA', false) AS critical,
       if(temperatura BETWEEN -60 AND 60 AND NOT isnan(temperatura), temperatura, NULL)
           AS valid_temp,
       coalesce(abs(latitud) <= 90 AND abs(longitud) <= 180 AND NOT isnan(latitud + longitud)
                AND NOT (latitud = 0 AND longitud = 0), false) AS placed
FROM (SELECT *, count(*) AS copies FROM sensores GROUP BY ALL)
