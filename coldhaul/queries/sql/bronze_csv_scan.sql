WITH texts AS (
    SELECT id_archivo, carga, if(sound, NULL, line) AS bad_line, if(sound, cells, NULL) AS good,
           good[list_position(header, 'id_pedido')] AS id_pedido,
           good[list_position(header, 'id_cliente')] AS id_cliente,
           good[list_position(header, 'id_producto')] AS id_producto,
           good[list_position(header, 'fecha')] AS fecha,
           good[list_position(header, 'monto')] AS monto,
           good[list_position(header, 'estado')] AS estado
    FROM upload_rows
    WHERE tabla = 'pedidos'
)
SELECT id_archivo, carga, id_pedido, id_cliente, id_producto, as_time(fecha) AS fecha,
       as_number(monto) AS monto, estado, bad_line
FROM texts
