CASE WHEN json_type(payload, '$1') = 'VARCHAR' THEN payload ->> '$1' END
