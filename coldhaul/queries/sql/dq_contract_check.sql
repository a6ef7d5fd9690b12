WITH layouts(tabla, names) AS (
    VALUES ('clientes', ['id_cliente', 'nombre', 'zona', 'tipo_cliente']),
           ('catalogo', ['id_producto', 'categoria', 'precio', 'tipo_entrega']),
           ('pedidos', ['id_pedido', 'id_cliente', 'id_producto', 'fecha', 'monto', 'estado']),
           ('pedidos_lotes', ['id_pedido', 'id_cliente', 'id_producto', 'fecha', 'monto', 'estado'])
), cells AS (
    SELECT * FROM (
        SELECT 'clientes' AS tabla, * FROM clientes
        UNION ALL BY NAME SELECT 'catalogo' AS tabla, * FROM catalogo
        UNION ALL BY NAME SELECT 'pedidos' AS tabla, * FROM pedidos
        UNION ALL BY NAME
        SELECT 'pedidos_lotes' AS tabla, * EXCLUDE (id_fila, carga) FROM pedidos_lotes
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (tabla))))
)
SELECT tabla, column_name, count(cells.tabla) AS row_count,
       row_count - count(nullif(cell, '')) AS missing,
       count(nullif(cell, '')) FILTER (
           (column_name = 'fecha' AND as_time(cell) IS NULL)
           OR (column_name IN ('monto', 'precio') AND as_number(cell) IS NULL)) AS wrong_type,
       count(*) FILTER (length(cell) > CASE
           WHEN column_name LIKE 'id%' THEN 10
           WHEN column_name = 'nombre' THEN 100
           WHEN column_name NOT IN ('fecha', 'monto', 'precio') THEN 50 END) AS too_long,
       coalesce(max(length(cell)), 0)::INT AS max_length,
       wrong_type + too_long = 0 AS passed
FROM (SELECT tabla, unnest(names) AS column_name FROM layouts)
LEFT JOIN cells USING (tabla, column_name)
GROUP BY tabla, column_name
