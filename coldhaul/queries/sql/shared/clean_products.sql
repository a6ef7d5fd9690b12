SELECT DISTINCT * FROM typed_products
