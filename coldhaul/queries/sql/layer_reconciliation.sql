WITH layers AS (
    SELECT 'bronze' AS layer, fecha, monto FROM typed_orders
    UNION ALL SELECT 'silver', fecha, monto FROM clean_orders
    UNION ALL SELECT 'star', fecha, monto FROM star
    UNION ALL SELECT 'matched', fecha, monto
    FROM (SELECT DISTINCT id_pedido, id_cliente, id_producto, fecha, monto, estado FROM star)
)
SELECT month_of(fecha) AS month,
       count(*) FILTER (layer = 'bronze') AS bronze_rows,
       coalesce(sum(monto) FILTER (layer = 'bronze'), 0) AS bronze_amount,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       coalesce(sum(monto) FILTER (layer = 'silver'), 0) AS silver_amount,
       silver_rows - count(*) FILTER (layer = 'matched') AS dropped_rows,
       count(*) FILTER (layer = 'star') - count(*) FILTER (layer = 'matched') AS extra_rows,
       count(*) FILTER (layer = 'star') AS star_rows,
       coalesce(sum(monto) FILTER (layer = 'star'), 0) AS star_amount
FROM layers
GROUP BY 1
