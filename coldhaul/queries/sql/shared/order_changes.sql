-- Each order's last good row in each daily file, typed.
SELECT id_pedido, id_cliente, id_producto, as_time(fecha) AS fecha, as_number(monto) AS monto,
       estado, carga
FROM load_rows
WHERE NOT (null_key OR nonpositive_amount OR text_amount)
QUALIFY id_fila = max(id_fila) OVER (PARTITION BY carga, id_pedido)
