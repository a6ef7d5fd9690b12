SELECT id_pedido, fecha, monto, estado, hora_programada, hora_real, zona, conductor, vehiculo,
       epoch(hora_real - hora_programada) / 60 AS delay_minutes
FROM clean_orders
LEFT JOIN deliveries USING (id_pedido)
