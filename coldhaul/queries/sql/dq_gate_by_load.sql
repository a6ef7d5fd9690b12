WITH counts AS (
    SELECT day AS carga, count(r.carga) AS row_count, count(*) FILTER (null_key) AS null_keys,
           count(*) FILTER (nonpositive_amount) AS nonpositive_amounts,
           count(*) FILTER (text_amount) AS text_amounts
    FROM load_days
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (id_fila) FROM load_rows) AS r ON r.carga = day
    GROUP BY day
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty'
               WHEN null_keys > 0 THEN 'null_key'
               WHEN nonpositive_amounts > 0 THEN 'nonpositive_amount'
               WHEN text_amounts > 0 THEN 'text_amount' END AS failed_rule,
       failed_rule IS NULL AS passed
FROM counts
