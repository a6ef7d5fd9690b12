SELECT DISTINCT * FROM typed_customers
