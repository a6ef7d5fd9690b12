SELECT DISTINCT carga, version, next_carga, id_producto, nullif(categoria, '') AS categoria,
       as_number(precio) AS precio, nullif(tipo_entrega, '') AS tipo_entrega
FROM catalogo_cargas
JOIN catalogue_versions USING (carga)
