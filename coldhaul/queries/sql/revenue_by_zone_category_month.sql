SELECT zona, categoria, anio, mes, count(*) AS orders, sum(monto) AS revenue
FROM star
GROUP BY ALL
