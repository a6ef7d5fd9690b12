WITH cells AS (
    SELECT c.*, cells[list_position(header, column_name)] AS cell
    FROM upload_columns AS c
    LEFT JOIN upload_rows AS r ON r.tabla = c.tabla AND r.carga = c.carga AND r.sound
)
SELECT tabla, carga, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(as_number(cell)) FILTER (NOT contains(cell, '.')) THEN 'bigint'
           WHEN count(as_number(cell)) THEN 'double'
           WHEN count(as_time(cell)) THEN 'timestamp'
           ELSE 'string' END AS data_type,
       files, count(cell) AS filled
FROM cells
GROUP BY tabla, carga, column_name, files
