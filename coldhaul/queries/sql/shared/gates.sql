SELECT (SELECT count(*) > 0 AND count(*) = count(id_cliente) FROM typed_customers) AS customers_ok,
       (SELECT count(*) > 0 AND count(*) = count(id_producto) FROM typed_products) AS products_ok,
       (SELECT count(*) > 0 AND bool_and(
                   coalesce(id_pedido, '') <> ''
                   AND (coalesce(monto, '') = '' OR coalesce(as_number(monto), 0) > 0))
        FROM pedidos) AS orders_ok
