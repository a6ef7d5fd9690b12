SELECT carga, (row_number() OVER (ORDER BY carga) - 1)::INT AS version,
       lead(carga) OVER (ORDER BY carga) AS next_carga
FROM catalogo_cargas
GROUP BY carga
HAVING count(*) = count(nullif(id_producto, ''))
