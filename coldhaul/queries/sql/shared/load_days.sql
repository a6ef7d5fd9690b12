SELECT unnest(generate_series(min(carga), max(carga), INTERVAL 1 DAY))::DATE AS day
FROM pedidos_lotes
