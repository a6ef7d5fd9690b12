WITH dated AS (
    SELECT id_cliente, fecha, monto, min(month_of(fecha)) OVER (PARTITION BY id_cliente) AS cohort
    FROM clean_orders
    WHERE id_cliente IS NOT NULL AND fecha IS NOT NULL
)
SELECT cohort, date_diff('month', cohort, fecha)::INT AS months_since,
       count(DISTINCT id_cliente) AS active, cohort_size, active / cohort_size AS retention,
       coalesce(sum(monto), 0) AS revenue
FROM dated
JOIN (SELECT cohort, count(DISTINCT id_cliente) AS cohort_size FROM dated GROUP BY ALL)
    USING (cohort)
GROUP BY cohort, months_since, cohort_size
