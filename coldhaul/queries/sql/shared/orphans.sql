SELECT relation, key_value, count(*) AS child_rows
FROM (SELECT 'pedidos.id_cliente' AS relation, id_cliente AS key_value
      FROM pedidos ANTI JOIN clientes USING (id_cliente)
      UNION ALL
      SELECT 'pedidos.id_producto', id_producto FROM pedidos ANTI JOIN catalogo USING (id_producto)
      UNION ALL
      SELECT 'entregas.id_pedido', id_pedido FROM entregas ANTI JOIN pedidos USING (id_pedido)
      UNION ALL
      SELECT 'sensores.vehiculo', vehiculo FROM sensores ANTI JOIN entregas USING (vehiculo))
WHERE key_value <> ''
GROUP BY ALL
