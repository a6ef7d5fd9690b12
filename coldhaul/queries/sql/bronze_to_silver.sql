SELECT 'pedidos' AS tabla, * FROM clean_orders
WHERE (SELECT customers_ok AND products_ok AND orders_ok FROM gates)
UNION ALL BY NAME
SELECT 'clientes' AS tabla, * FROM clean_customers
WHERE (SELECT customers_ok FROM gates)
UNION ALL BY NAME
SELECT 'catalogo' AS tabla, * FROM clean_products
WHERE (SELECT customers_ok AND products_ok FROM gates)
