SELECT 'fact_pedidos' AS tabla, * FROM clean_orders
UNION ALL BY NAME
SELECT 'dim_cliente' AS tabla, * FROM clean_customers WHERE id_cliente IS NOT NULL
UNION ALL BY NAME
SELECT 'dim_producto' AS tabla, * FROM clean_products WHERE id_producto IS NOT NULL
UNION ALL BY NAME
SELECT 'dim_tiempo' AS tabla, * FROM order_times
