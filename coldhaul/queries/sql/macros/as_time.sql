CASE WHEN regexp_full_match(
         trim($1), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
     THEN TRY_CAST(regexp_replace(trim($1), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
          - coalesce(TRY_CAST(ltrim(nullif(regexp_extract(trim($1), '[+-]\d\d:\d\d$'), ''), '+')
                              || ':00' AS INTERVAL), INTERVAL 0 SECOND)
END
