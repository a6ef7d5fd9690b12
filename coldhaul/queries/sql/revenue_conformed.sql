SELECT c.id_cliente IS NOT NULL AS known_customer, zona,
       p.id_producto IS NOT NULL AS known_product, categoria,
       year(fecha)::INT AS anio, month(fecha)::INT AS mes, count(*) AS orders, sum(monto) AS revenue
FROM clean_orders AS o
LEFT JOIN (SELECT DISTINCT ON (id_cliente) * FROM clean_customers ORDER BY nombre, zona) AS c
    ON c.id_cliente = o.id_cliente
LEFT JOIN (SELECT DISTINCT ON (id_producto) * FROM clean_products ORDER BY categoria) AS p
    ON p.id_producto = o.id_producto
GROUP BY ALL
