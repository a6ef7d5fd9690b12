WITH judged AS (
    SELECT *, nullif(concat_ws(
               ',', if(null_key, 'null_key', NULL),
               if(nonpositive_amount, 'nonpositive_amount', NULL),
               if(text_amount, 'text_amount', NULL),
               if(length(id_pedido) > 10 OR length(id_cliente) > 10 OR length(id_producto) > 10
                  OR length(estado) > 50, 'too_long', NULL)), '') AS reasons
    FROM load_rows
)
SELECT id_fila, carga, if(reasons IS NULL, 'accepted', 'quarantined') AS outcome, reasons,
       id_pedido, monto
FROM judged
