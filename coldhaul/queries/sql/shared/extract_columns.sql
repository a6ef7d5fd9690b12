-- The columns of the three sales extracts, in source order.
SELECT tabla, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
FROM (VALUES ('clientes', ['id_cliente', 'nombre', 'zona', 'tipo_cliente']),
             ('catalogo', ['id_producto', 'categoria', 'precio', 'tipo_entrega']),
             ('pedidos', ['id_pedido', 'id_cliente', 'id_producto', 'fecha', 'monto', 'estado'])
     ) AS layouts(tabla, names)
