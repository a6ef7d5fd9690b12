WITH days AS (
    SELECT categoria,
           unnest(generate_series(min(fecha)::DATE, max(fecha)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM star
    GROUP BY categoria
), daily AS (
    SELECT d.categoria, day, count(fecha) AS orders, coalesce(sum(monto), 0) AS revenue
    FROM days AS d
    LEFT JOIN star AS s ON s.categoria IS NOT DISTINCT FROM d.categoria AND fecha::DATE = day
    GROUP BY ALL
)
SELECT *, avg(revenue) OVER (PARTITION BY categoria ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
       sum(revenue) OVER (PARTITION BY categoria, month_of(day) ORDER BY day) AS month_to_date,
       lag(revenue, 7) OVER (PARTITION BY categoria ORDER BY day) AS week_before
FROM daily
