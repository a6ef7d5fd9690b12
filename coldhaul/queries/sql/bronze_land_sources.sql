SELECT tabla, column_name, position, count(extract_cells.tabla) AS row_count,
       count(cell) AS filled, count(DISTINCT cell) AS distinct_values,
       coalesce(sum(length(cell)), 0)::BIGINT AS characters
FROM extract_columns
LEFT JOIN extract_cells USING (tabla, column_name)
GROUP BY ALL
