WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY id_producto) AS holding
    FROM (SELECT DISTINCT id_cliente, fecha, id_producto FROM typed_orders)
    WHERE id_cliente IS NOT NULL AND fecha IS NOT NULL AND id_producto IS NOT NULL
)
SELECT a.id_producto AS product_a, b.id_producto AS product_b, count(*) AS baskets,
       a.holding AS baskets_a, b.holding AS baskets_b,
       count(*) * (SELECT count(DISTINCT (id_cliente, fecha)) FROM items)
           / (a.holding * b.holding) AS lift
FROM items AS a
JOIN items AS b USING (id_cliente, fecha)
WHERE a.id_producto < b.id_producto
GROUP BY a.id_producto, b.id_producto, a.holding, b.holding
HAVING count(*) > 1
