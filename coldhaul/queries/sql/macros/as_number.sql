CASE WHEN regexp_full_match($1, ' *[+-]?\d{1,12}(\.\d+)? *') THEN TRY_CAST(trim($1) AS DOUBLE) END
