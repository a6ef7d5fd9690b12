SELECT nullif(id_producto, '') AS id_producto, nullif(categoria, '') AS categoria,
       as_number(precio) AS precio, nullif(tipo_entrega, '') AS tipo_entrega
FROM catalogo
