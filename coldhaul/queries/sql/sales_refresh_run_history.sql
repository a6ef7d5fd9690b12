WITH files AS (
    SELECT carga, NOT bool_or(broken) AS passed, count(*) AS fact_rows,
           count(DISTINCT fecha) AS time_rows, sum(monto) AS revenue
    FROM (SELECT DISTINCT carga, id_pedido, id_cliente, id_producto, as_time(fecha) AS fecha,
                 as_number(monto) AS monto, estado,
                 null_key OR nonpositive_amount OR text_amount AS broken
          FROM load_rows)
    GROUP BY carga
), runs AS (
    SELECT day, (SELECT max(carga) FROM files WHERE carga <= day) AS in_bronze,
           (SELECT max(carga) FROM files WHERE carga <= day AND passed) AS in_gold
    FROM load_days
)
SELECT day AS run_date, in_bronze = day AS landed, bronze.passed, in_gold AS gold_carga,
       coalesce(gold.fact_rows, 0) AS fact_rows, coalesce(gold.time_rows, 0) AS time_rows,
       coalesce(gold.revenue, 0) AS revenue
FROM runs
JOIN files AS bronze ON bronze.carga = in_bronze
LEFT JOIN files AS gold ON gold.carga = in_gold
