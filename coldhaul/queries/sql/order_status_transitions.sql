WITH spells AS (
    SELECT id_pedido, carga, id_fila, estado
    FROM pedidos_lotes
    WHERE id_pedido <> '' AND estado <> ''
    QUALIFY estado IS DISTINCT FROM lag(estado)
        OVER (PARTITION BY id_pedido ORDER BY carga, id_fila)
), moves AS (
    SELECT id_pedido, estado AS from_estado, lead(estado) OVER in_order AS to_estado,
           lead(carga) OVER in_order - carga AS days
    FROM spells
    WINDOW in_order AS (PARTITION BY id_pedido ORDER BY carga, id_fila)
)
SELECT from_estado, to_estado, count(*) AS transitions, count(DISTINCT id_pedido) AS orders,
       avg(days) AS mean_days, max(days)::INT AS max_days
FROM moves
WHERE to_estado IS NOT NULL
GROUP BY ALL
