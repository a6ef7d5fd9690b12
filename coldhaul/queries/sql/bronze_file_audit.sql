WITH files AS (
    SELECT a.id_archivo, a.tabla, a.carga, declared, coalesce(cells, []) AS named
    FROM archivos AS a
    JOIN (SELECT tabla, list(column_name ORDER BY position) AS declared
          FROM extract_columns GROUP BY ALL) USING (tabla)
    LEFT JOIN upload_lines AS h ON h.id_archivo = a.id_archivo AND line_number = 1
), typed_cells AS (
    SELECT id_archivo, sound,
           if(tabla = 'pedidos', cells[list_position(header, 'fecha')], NULL) AS a_time,
           CASE tabla WHEN 'pedidos' THEN cells[list_position(header, 'monto')]
                      WHEN 'catalogo' THEN cells[list_position(header, 'precio')] END AS a_number
    FROM upload_rows
)
SELECT id_archivo, tabla, carga,
       array_to_string([n FOR n IN declared IF list_position(named, n) IS NULL], ',')
           AS missing_columns,
       array_to_string([n FOR n, i IN named IF list_position(named, n) = i AND n NOT IN declared],
                       ',') AS extra_columns,
       count(sound) AS data_lines, count(*) FILTER (NOT sound) AS malformed_lines,
       count(a_time) FILTER (sound AND as_time(a_time) IS NULL)
           + count(a_number) FILTER (sound AND as_number(a_number) IS NULL) AS unreadable_values
FROM files
LEFT JOIN typed_cells USING (id_archivo)
GROUP BY ALL
