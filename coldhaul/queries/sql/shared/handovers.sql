SELECT DISTINCT id_pedido, vehiculo, hora_real
FROM entregas
WHERE id_pedido IS NOT NULL AND vehiculo IS NOT NULL AND hora_real IS NOT NULL
