SELECT *
FROM clean_orders
JOIN clean_customers USING (id_cliente)
JOIN clean_products USING (id_producto)
JOIN order_times USING (fecha)
