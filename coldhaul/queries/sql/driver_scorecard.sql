WITH done AS (
    SELECT *, hora_real > hora_programada AS is_late,
           avg(is_late::INT) OVER (PARTITION BY zona, hour(hora_programada)) AS usual
    FROM deliveries
    WHERE conductor IS NOT NULL AND hora_programada IS NOT NULL AND hora_real IS NOT NULL
)
SELECT conductor, count(*) AS deliveries, count(*) FILTER (is_late) AS late,
       count(DISTINCT hora_real::DATE) AS days_worked, count(DISTINCT vehiculo) AS vehicles,
       sum(usual) AS expected_late, late / nullif(expected_late, 0) AS late_ratio
FROM done
GROUP BY conductor
