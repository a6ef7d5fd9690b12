SELECT tabla, carga, column_name, lag(data_type) OVER loads AS old_type, data_type AS new_type,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change
FROM (SELECT DISTINCT tabla, carga FROM upload_types)
JOIN (SELECT DISTINCT tabla, column_name FROM upload_types) USING (tabla)
LEFT JOIN upload_types USING (tabla, carga, column_name)
WINDOW loads AS (PARTITION BY tabla, column_name ORDER BY carga)
QUALIFY row_number() OVER loads > 1 AND old_type IS DISTINCT FROM new_type
