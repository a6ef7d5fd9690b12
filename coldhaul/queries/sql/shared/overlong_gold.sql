-- The Gold rows that don't fit the warehouse, any one of which fails its load.
SELECT *
FROM gold_rows
WHERE greatest(length(id_pedido), length(id_cliente), length(id_producto)) > 10
   OR length(nombre) > 100
   OR greatest(length(zona), length(tipo_cliente), length(categoria), length(tipo_entrega),
               length(estado)) > 50
