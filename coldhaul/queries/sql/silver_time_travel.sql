SELECT as_of, version, id_producto, categoria, precio, tipo_entrega
FROM (SELECT DISTINCT carga AS as_of FROM catalogo_cargas)
JOIN catalogue_rows ON carga <= as_of AND (next_carga IS NULL OR next_carga > as_of)
