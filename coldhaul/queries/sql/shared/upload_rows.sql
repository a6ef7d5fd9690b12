SELECT body.*, head.cells AS header, coalesce(len(body.cells) = len(head.cells), false) AS sound
FROM upload_lines AS body
JOIN upload_lines AS head USING (id_archivo)
WHERE head.line_number = 1 AND body.line_number > 1
