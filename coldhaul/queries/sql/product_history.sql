WITH chosen AS (
    SELECT * FROM catalogue_rows
    QUALIFY row_number() OVER (
        PARTITION BY carga, id_producto
        ORDER BY precio DESC NULLS LAST, categoria DESC NULLS LAST,
                 tipo_entrega DESC NULLS LAST) = 1
), runs AS (
    SELECT *, version - row_number() OVER (
               PARTITION BY id_producto, categoria, precio, tipo_entrega ORDER BY version) AS run
    FROM chosen
)
SELECT id_producto, min(carga) AS valid_from, last(next_carga ORDER BY carga) AS valid_to,
       valid_to IS NULL AS is_current, categoria, precio, tipo_entrega
FROM runs
GROUP BY id_producto, categoria, precio, tipo_entrega, run
