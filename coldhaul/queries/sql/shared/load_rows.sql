-- The rows of the daily order files as text, with the gate rules that each breaks.
SELECT id_fila, carga, nullif(id_pedido, '') AS id_pedido, nullif(id_cliente, '') AS id_cliente,
       nullif(id_producto, '') AS id_producto, nullif(fecha, '') AS fecha,
       nullif(monto, '') AS monto, nullif(estado, '') AS estado,
       coalesce(id_pedido, '') = '' AS null_key,
       coalesce(as_number(monto) <= 0, false) AS nonpositive_amount,
       coalesce(monto, '') <> '' AND as_number(monto) IS NULL AS text_amount
FROM pedidos_lotes
