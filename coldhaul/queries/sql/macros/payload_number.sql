CASE WHEN json_type(payload, '$1') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       OR regexp_full_match(payload ->> '$1', ' *[+-]?\d{1,12}(\.\d+)? *')
     THEN trim(payload ->> '$1') END
