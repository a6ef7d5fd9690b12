-- Every non-empty line of the uploads with its cells, null if its quoting is broken.
SELECT id_archivo, carga, tabla, line, line_number,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
                  FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS cells
FROM (SELECT id_archivo, carga, tabla, unnest(lines) AS line,
             generate_subscripts(lines, 1) AS line_number
      FROM (SELECT *, [text FOR text IN regexp_split_to_array(
                           regexp_replace(contenido, '^\x{FEFF}', ''), '\r?\n') IF text <> '']
                      AS lines
            FROM archivos))
