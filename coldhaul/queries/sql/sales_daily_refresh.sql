SELECT *
FROM clean_orders
LEFT JOIN clean_customers USING (id_cliente)
LEFT JOIN clean_products USING (id_producto)
LEFT JOIN order_times USING (fecha)
WHERE (SELECT customers_ok AND products_ok AND orders_ok FROM gates)
