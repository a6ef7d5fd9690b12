WITH buyers AS (
    SELECT id_cliente, (max(max(fecha)) OVER ()::DATE - max(fecha)::DATE)::INT AS recency_days,
           count(*) AS orders, coalesce(sum(cents(monto)), 0) AS amount, count(*) OVER () AS n
    FROM clean_orders
    WHERE id_cliente IS NOT NULL AND fecha IS NOT NULL
    GROUP BY id_cliente
)
SELECT id_cliente, recency_days, orders, amount::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INT AS m_score
FROM buyers
