WITH declared(tabla, column_name, parent) AS (
    VALUES ('dim_cliente', 'id_cliente', NULL), ('dim_producto', 'id_producto', NULL),
           ('dim_tiempo', 'fecha', NULL), ('fact_pedidos', 'id_pedido', NULL),
           ('fact_pedidos', 'id_cliente', 'dim_cliente'),
           ('fact_pedidos', 'id_producto', 'dim_producto'), ('fact_pedidos', 'fecha', 'dim_tiempo')
), used AS (
    SELECT tabla, column_name, cell, count(*) AS uses
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id_pedido, id_cliente, id_producto, fecha))
    GROUP BY ALL
), judged AS (
    SELECT d.*, c.uses,
           if(parent IS NULL, c.uses > 1 OR c.cell IS NULL,
              c.cell IS NOT NULL AND p.cell IS NULL) AS bad
    FROM declared AS d
    LEFT JOIN used AS c ON c.tabla = d.tabla AND c.column_name = d.column_name
    LEFT JOIN used AS p ON p.tabla = d.parent AND p.column_name = d.column_name AND p.cell = c.cell
)
SELECT tabla, column_name, if(parent IS NULL, 'primary_key', 'foreign_key') AS key_kind,
       count(uses) FILTER (bad) AS bad_values,
       coalesce(sum(uses) FILTER (bad), 0)::BIGINT AS bad_rows
FROM judged
WHERE NOT EXISTS (SELECT 1 FROM overlong_gold)
GROUP BY ALL
