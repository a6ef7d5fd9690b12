SELECT nullif(id_cliente, '') AS id_cliente, nullif(nombre, '') AS nombre,
       nullif(zona, '') AS zona, nullif(tipo_cliente, '') AS tipo_cliente
FROM clientes
