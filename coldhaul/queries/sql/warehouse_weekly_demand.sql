SELECT tipo_cliente, tipo_entrega, dia_semana, count(*) AS orders, sum(monto) AS revenue,
       count(DISTINCT id_cliente) AS customers
FROM star
WHERE NOT EXISTS (SELECT 1 FROM overlong_gold)
GROUP BY ALL
