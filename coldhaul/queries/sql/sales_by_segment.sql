SELECT grouping(zona, tipo_cliente, categoria, tipo_entrega, estado)::INT AS rollup_mask,
       zona, tipo_cliente, categoria, tipo_entrega, estado,
       count(*) AS orders, sum(monto) AS revenue, count(DISTINCT id_cliente) AS customers
FROM star
GROUP BY CUBE (zona, tipo_cliente, categoria, tipo_entrega, estado)
HAVING count(*) > 0
