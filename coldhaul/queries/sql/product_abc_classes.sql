WITH ranked AS (
    SELECT id_producto, amount, row_number() OVER in_order AS place,
           sum(amount) OVER in_order AS so_far, sum(amount) OVER () AS total
    FROM (SELECT id_producto, sum(cents(monto)) AS amount
          FROM clean_orders
          WHERE id_producto IS NOT NULL AND cents(monto) > 0
          GROUP BY ALL)
    WINDOW in_order AS (ORDER BY amount DESC, id_producto)
)
SELECT id_producto, amount::DOUBLE AS revenue, place, so_far / total AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
