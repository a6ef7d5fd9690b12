WITH stored_columns AS (
    SELECT l.tabla, l.carga, column_name, min(c.carga) AS first_carga,
           bool_or(c.carga = l.carga) AS in_load
    FROM (SELECT DISTINCT tabla, carga FROM archivos) AS l
    JOIN upload_columns AS c ON c.tabla = l.tabla AND c.carga <= l.carga
    GROUP BY l.tabla, l.carga, column_name
), stored_rows AS (
    SELECT DISTINCT tabla, carga, names,
           [cells[list_position(header, name)] FOR name IN names] AS row
    FROM upload_rows
    JOIN (SELECT tabla, carga, list(column_name) AS names FROM stored_columns GROUP BY ALL)
        USING (tabla, carga)
    WHERE sound
)
SELECT c.*, count(r.row) AS row_count, count(r.row[list_position(names, column_name)]) AS filled
FROM stored_columns AS c
LEFT JOIN stored_rows AS r ON r.tabla = c.tabla AND r.carga = c.carga
GROUP BY ALL
