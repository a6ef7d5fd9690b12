SELECT *, NULL::DATE AS carga FROM clean_orders ANTI JOIN order_changes USING (id_pedido)
UNION ALL
SELECT * FROM order_changes QUALIFY carga = max(carga) OVER (PARTITION BY id_pedido)
