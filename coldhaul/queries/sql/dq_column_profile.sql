WITH counted AS (
    SELECT carga, column_name, cell, count(*) AS n,
           min(carga) OVER (PARTITION BY column_name, cell) AS first_seen
    FROM load_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (id_pedido, id_cliente, id_producto, fecha, monto, estado))
    GROUP BY carga, column_name, cell
)
SELECT carga, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0)) / sum(n) AS null_share, count(cell) AS distinct_values,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(if(cell IS NULL, 0, n)) AS top_count,
       count(cell) FILTER (first_seen = carga) AS new_values
FROM counted
GROUP BY carga, column_name
