WITH judged AS (
    SELECT 1 AS step, 'clientes' AS tabla, to_json(c)::VARCHAR AS typed,
           concat_ws(',', if(id_cliente IS NULL, 'null_key', NULL),
                     if(length(id_cliente) > 10 OR length(nombre) > 100 OR length(zona) > 50
                        OR length(tipo_cliente) > 50, 'too_long', NULL)) AS reasons
    FROM typed_customers AS c
    UNION ALL
    SELECT 2, 'catalogo', to_json(p)::VARCHAR,
           concat_ws(',', if(id_producto IS NULL, 'null_key', NULL),
                     if(length(id_producto) > 10 OR length(categoria) > 50
                        OR length(tipo_entrega) > 50, 'too_long', NULL))
    FROM typed_products AS p
    UNION ALL
    SELECT 3, 'pedidos',
           to_json([nullif(id_pedido, ''), nullif(id_cliente, ''), nullif(id_producto, ''),
                    as_time(fecha)::VARCHAR, as_number(monto)::VARCHAR,
                    nullif(estado, '')])::VARCHAR,
           concat_ws(',', if(coalesce(id_pedido, '') = '', 'null_key', NULL),
                     if(as_number(monto) <= 0, 'nonpositive_amount', NULL),
                     if(monto <> '' AND as_number(monto) IS NULL, 'text_amount', NULL),
                     if(greatest(length(id_pedido), length(id_cliente), length(id_producto)) > 10
                        OR length(estado) > 50, 'too_long', NULL))
    FROM pedidos
)
SELECT tabla, reasons, count(*) AS row_count FROM judged WHERE reasons <> '' GROUP BY ALL
UNION ALL
-- A table that is left without rows stops those after it.
SELECT tabla, NULL, count(DISTINCT typed)
FROM judged
WHERE reasons = ''
GROUP BY step, tabla
QUALIFY row_number() OVER (ORDER BY step) = step
