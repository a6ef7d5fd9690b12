WITH parents AS (
    SELECT 'pedidos.id_cliente' AS relation, id_cliente AS parent FROM clientes
    UNION SELECT 'pedidos.id_producto', id_producto FROM catalogo
    UNION SELECT 'entregas.id_pedido', id_pedido FROM pedidos
    UNION SELECT 'sensores.vehiculo', vehiculo FROM entregas
)
SELECT o.relation, key_value, child_rows, count(parent) AS candidates,
       if(count(parent) = 1, min(parent), NULL) AS repaired_key
FROM orphans AS o
LEFT JOIN parents AS p ON p.relation = o.relation AND upper(trim(parent)) = upper(trim(key_value))
GROUP BY ALL
