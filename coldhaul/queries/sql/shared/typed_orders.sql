SELECT nullif(id_pedido, '') AS id_pedido, nullif(id_cliente, '') AS id_cliente,
       nullif(id_producto, '') AS id_producto, as_time(fecha) AS fecha,
       as_number(monto) AS monto, nullif(estado, '') AS estado
FROM pedidos
