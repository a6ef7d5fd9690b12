SELECT tabla, carga, column_name, count(*) AS files
FROM (SELECT tabla, carga, unnest(list_distinct(cells)) AS column_name
      FROM upload_lines
      WHERE line_number = 1)
GROUP BY ALL
