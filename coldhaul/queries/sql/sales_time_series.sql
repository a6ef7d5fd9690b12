SELECT CASE WHEN dia IS NOT NULL THEN 'day' WHEN mes IS NOT NULL THEN 'month'
            WHEN anio IS NOT NULL THEN 'year' WHEN hora IS NOT NULL THEN 'hour'
            ELSE 'weekday' END AS grain,
       anio, mes, dia, hora, dia_semana,
       count(*) AS orders, sum(monto) AS revenue, avg(monto) AS mean_amount
FROM clean_orders
JOIN order_times USING (fecha)
GROUP BY GROUPING SETS ((anio), (anio, mes), (anio, mes, dia), (hora), (dia_semana))
