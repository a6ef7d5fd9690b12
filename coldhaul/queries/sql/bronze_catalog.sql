SELECT tabla, position, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(as_number(cell)) FILTER (NOT contains(cell, '.')) THEN 'bigint'
           WHEN count(as_number(cell)) THEN 'double'
           WHEN count(as_time(cell)) THEN 'timestamp'
           ELSE 'string' END AS data_type
FROM extract_columns
LEFT JOIN extract_cells USING (tabla, column_name)
GROUP BY tabla, position, column_name
