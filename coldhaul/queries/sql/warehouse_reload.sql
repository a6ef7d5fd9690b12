WITH layouts(tabla, names) AS (
    VALUES ('dim_cliente', ['id_cliente', 'nombre', 'zona', 'tipo_cliente']),
           ('dim_producto', ['id_producto', 'categoria', 'precio', 'tipo_entrega']),
           ('dim_tiempo', ['fecha', 'anio', 'mes', 'dia', 'hora', 'dia_semana']),
           ('fact_pedidos', ['id_pedido', 'id_cliente', 'id_producto', 'fecha', 'monto', 'estado'])
), declared AS (
    SELECT *, CASE WHEN column_name LIKE 'id%' THEN 'varchar(10)'
                   WHEN column_name = 'nombre' THEN 'varchar(100)'
                   WHEN column_name IN ('precio', 'monto') THEN 'double'
                   WHEN column_name = 'fecha' THEN 'timestamp'
                   WHEN tabla = 'dim_tiempo' THEN 'int'
                   ELSE 'varchar(50)' END AS declared_type
    FROM (SELECT tabla, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
          FROM layouts)
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (tabla))))
)
SELECT tabla, column_name, position, declared_type, count(cells.tabla) AS row_count,
       count(cell) AS filled, count(DISTINCT cell) AS distinct_values
FROM declared
LEFT JOIN cells USING (tabla, column_name)
WHERE NOT EXISTS (
    SELECT 1 FROM declared JOIN cells USING (tabla, column_name)
    WHERE length(cell) > TRY_CAST(regexp_extract(declared_type, '\d+') AS INT))
GROUP BY ALL
