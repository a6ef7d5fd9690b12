WITH limits AS (
    SELECT id_producto, amounts[(n + 3) // 4] AS low, amounts[(3 * n + 3) // 4] AS high,
           high + 3 * (high - low) AS fence
    FROM (SELECT id_producto, count(*) AS n, list(cents(monto) ORDER BY monto) AS amounts
          FROM clean_orders
          WHERE monto IS NOT NULL
          GROUP BY id_producto)
    WHERE n >= 20
)
SELECT id_pedido, id_producto, fecha, monto, low::DOUBLE AS q1, high::DOUBLE AS q3,
       fence::DOUBLE AS upper_limit
FROM clean_orders
JOIN limits USING (id_producto)
WHERE cents(monto) > fence
