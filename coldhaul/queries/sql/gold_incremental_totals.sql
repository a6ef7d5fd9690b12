-- Recomputes the whole table just before and just after each load.
WITH every_row AS (
    SELECT *, DATE '0001-01-01' AS written FROM clean_orders
    UNION ALL SELECT * FROM order_changes
), states AS (
    SELECT carga, is_after, fecha::DATE AS day, estado, coalesce(cents(monto), 0) AS amount
    FROM (SELECT DISTINCT carga, unnest([false, true]) AS is_after FROM pedidos_lotes)
    JOIN every_row ON written < carga + is_after::INT
    QUALIFY written = max(written) OVER (PARTITION BY carga, is_after, id_pedido)
)
SELECT carga, day, estado, count(*) FILTER (is_after) AS orders,
       sum(if(is_after, amount, 0))::DOUBLE AS revenue,
       sum(if(is_after, 1, -1))::BIGINT AS orders_change,
       sum(if(is_after, amount, -amount))::DOUBLE AS revenue_change
FROM states
GROUP BY carga, day, estado
HAVING orders_change <> 0 OR revenue_change <> 0
