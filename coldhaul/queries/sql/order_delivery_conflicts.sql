WITH compared AS (
    SELECT id_pedido, min(fecha) AS fecha, min(hora_real) AS first_handover,
           list(DISTINCT coalesce(estado, '')) AS statuses
    FROM clean_orders
    LEFT JOIN deliveries USING (id_pedido)
    WHERE id_pedido IS NOT NULL
    GROUP BY ALL
)
SELECT id_pedido, 'delivered_without_handover' AS conflict, fecha, first_handover
FROM compared WHERE statuses = ['ENTREGADO'] AND first_handover IS NULL
UNION ALL
SELECT id_pedido, 'cancelled_but_handed_over', fecha, first_handover
FROM compared WHERE statuses = ['CANCELADO'] AND first_handover IS NOT NULL
UNION ALL
SELECT id_pedido, 'handed_over_before_order', fecha, first_handover
FROM compared WHERE first_handover < fecha
