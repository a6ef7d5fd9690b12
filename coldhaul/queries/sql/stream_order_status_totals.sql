SELECT estado, count(*) AS orders, coalesce(sum(monto), 0) AS amount
FROM (SELECT * FROM order_changes QUALIFY carga = max(carga) OVER (PARTITION BY id_pedido))
GROUP BY estado
