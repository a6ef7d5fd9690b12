SELECT zona, month,
       row_number() OVER (PARTITION BY zona, month ORDER BY total DESC, id_producto)::INT AS place,
       id_producto, orders, total::DOUBLE AS revenue
FROM (SELECT zona, month_of(fecha) AS month, id_producto, count(*) AS orders,
             sum(cents(monto)) AS total
      FROM star
      WHERE monto IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
