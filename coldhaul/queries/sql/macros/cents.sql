CAST(CAST($1 AS VARCHAR) AS DECIMAL(16, 2))
