-- Every record of the envelopes, decoded as far as it goes.
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS payload
FROM (SELECT *, try(decode(bytes)) AS text
      FROM (SELECT id_sobre, recibido, position, record.kinesis.partition_key AS partition_key,
                   record.kinesis.sequence_number AS sequence_number, record.kinesis.data AS data,
                   try(from_base64(record.kinesis.data)) AS bytes
            FROM (SELECT id_sobre, recibido, unnest(records) AS record,
                         (generate_subscripts(records, 1) - 1)::INT AS position
                  FROM sobres)))
