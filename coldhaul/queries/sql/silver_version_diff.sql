WITH newer AS (
    SELECT carga, id_producto, categoria, precio, tipo_entrega FROM catalogue_rows WHERE version > 0
), older AS (
    SELECT next_carga AS carga, id_producto, categoria, precio, tipo_entrega
    FROM catalogue_rows
    WHERE next_carga IS NOT NULL
)
SELECT carga, 'new' AS side,
       if((carga, id_producto) IN (SELECT (carga, id_producto) FROM older), 'update', 'insert')
           AS change,
       * EXCLUDE (carga)
FROM (SELECT * FROM newer EXCEPT SELECT * FROM older)
UNION ALL
SELECT carga, 'old',
       if((carga, id_producto) IN (SELECT (carga, id_producto) FROM newer), 'update', 'delete'),
       * EXCLUDE (carga)
FROM (SELECT * FROM older EXCEPT SELECT * FROM newer)
