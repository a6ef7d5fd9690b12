WITH placed AS (
    SELECT * FROM typed_orders
    WHERE id_pedido IS NOT NULL AND fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_pedido ORDER BY fecha, id_producto NULLS LAST) = 1
), leads AS (
    SELECT o.id_pedido, id_producto, month_of(fecha) AS month, count(d.id_pedido) AS attempts,
           min(epoch(hora_real - fecha) / 3600) FILTER (hora_real >= fecha) AS hours
    FROM placed AS o
    LEFT JOIN deliveries AS d ON d.id_pedido = o.id_pedido
    GROUP BY ALL
)
SELECT tipo_entrega, month, count(*) AS orders, count(hours) AS delivered,
       count(*) FILTER (attempts > 1) AS retried, avg(hours) AS mean_hours,
       list(hours ORDER BY hours NULLS LAST)[(9 * count(hours) + 9) // 10] AS p90_hours
FROM leads
LEFT JOIN (SELECT id_producto, min(tipo_entrega) AS tipo_entrega FROM typed_products GROUP BY ALL)
    USING (id_producto)
GROUP BY tipo_entrega, month
