SELECT DISTINCT fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes, day(fecha)::INT AS dia,
       hour(fecha)::INT AS hora, (dayofweek(fecha) + 1)::INT AS dia_semana
FROM typed_orders
WHERE fecha IS NOT NULL
