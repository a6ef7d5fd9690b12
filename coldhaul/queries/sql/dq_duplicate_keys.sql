SELECT 'clientes' AS tabla, id_cliente AS key_value, count(*) AS raw_rows,
       count(DISTINCT t) AS versions,
       concat_ws(',', if(count(DISTINCT [nombre]) > 1, 'nombre', NULL),
                 if(count(DISTINCT [zona]) > 1, 'zona', NULL),
                 if(count(DISTINCT [tipo_cliente]) > 1, 'tipo_cliente', NULL)) AS differing_columns
FROM typed_customers AS t WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING versions > 1
UNION ALL
SELECT 'catalogo', id_producto, count(*), count(DISTINCT t) AS versions,
       concat_ws(',', if(count(DISTINCT [categoria]) > 1, 'categoria', NULL),
                 if(count(DISTINCT [precio]) > 1, 'precio', NULL),
                 if(count(DISTINCT [tipo_entrega]) > 1, 'tipo_entrega', NULL))
FROM typed_products AS t WHERE id_producto IS NOT NULL GROUP BY id_producto HAVING versions > 1
UNION ALL
SELECT 'pedidos', id_pedido, count(*), count(DISTINCT t) AS versions,
       concat_ws(',', if(count(DISTINCT [id_cliente]) > 1, 'id_cliente', NULL),
                 if(count(DISTINCT [id_producto]) > 1, 'id_producto', NULL),
                 if(count(DISTINCT [fecha]) > 1, 'fecha', NULL),
                 if(count(DISTINCT [monto]) > 1, 'monto', NULL),
                 if(count(DISTINCT [estado]) > 1, 'estado', NULL))
FROM typed_orders AS t WHERE id_pedido IS NOT NULL GROUP BY id_pedido HAVING versions > 1
