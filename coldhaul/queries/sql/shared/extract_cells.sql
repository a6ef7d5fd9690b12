-- Every cell of the three sales extracts, with empty as null.
SELECT tabla, column_name, nullif(cell, '') AS cell
FROM (SELECT 'clientes' AS tabla, *
      FROM clientes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
      UNION ALL
      SELECT 'catalogo', *
      FROM catalogo UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
      UNION ALL
      SELECT 'pedidos', *
      FROM pedidos UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
