SELECT m.id_sobre, m.position, m.recibido, m.data,
       CASE WHEN m.data IS NULL THEN 'no_data'
            WHEN m.bytes IS NULL THEN 'bad_base64'
            WHEN m.text IS NULL THEN 'bad_utf8'
            WHEN m.payload IS NULL THEN 'bad_json'
            ELSE 'missing_field' END AS reason
FROM messages AS m
LEFT JOIN payloads AS p USING (id_sobre, position)
WHERE m.payload IS NULL OR (p.critical AND NOT p.complete)
