WITH watched AS (
    SELECT id_pedido, bool_or(critical) AS warm
    FROM handovers AS h
    JOIN readings AS r
        ON r.vehiculo = h.vehiculo AND r.timestamp BETWEEN hora_real - INTERVAL 2 HOUR AND hora_real
    GROUP BY id_pedido
)
SELECT categoria, count(*) AS monitored, count(*) FILTER (warm) AS exposed,
       coalesce(sum(monto), 0) AS monitored_revenue,
       coalesce(sum(monto) FILTER (warm), 0) AS exposed_revenue,
       count(DISTINCT id_cliente) FILTER (warm) AS exposed_customers
FROM clean_orders
JOIN watched USING (id_pedido)
LEFT JOIN (SELECT id_producto, min(categoria) AS categoria FROM typed_products GROUP BY ALL)
    USING (id_producto)
GROUP BY categoria
