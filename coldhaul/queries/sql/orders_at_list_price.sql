WITH prices AS (
    SELECT * FROM catalogue_rows
    QUALIFY row_number() OVER (PARTITION BY carga, id_producto
                               ORDER BY precio DESC NULLS LAST, categoria DESC NULLS LAST) = 1
)
SELECT id_pedido, id_producto, fecha, monto, carga, categoria, precio,
       if(precio > 0, monto / precio, NULL) AS price_multiple
FROM (SELECT *, (SELECT max(carga) FROM catalogue_versions WHERE carga <= fecha::DATE) AS carga
      FROM clean_orders)
LEFT JOIN prices USING (carga, id_producto)
