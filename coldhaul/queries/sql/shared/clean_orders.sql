SELECT DISTINCT * FROM typed_orders
