WITH RECURSIVE named AS (
    SELECT id_cliente, zona,
           regexp_replace(lower(strip_accents(nombre)), '[^a-z0-9]', '', 'g') AS name
    FROM clean_customers
    WHERE id_cliente IS NOT NULL
), links AS (
    SELECT a.id_cliente, b.id_cliente AS other
    FROM named AS a
    JOIN named AS b USING (zona)
    WHERE a.name <> '' AND b.name <> '' AND abs(length(a.name) - length(b.name)) <= 1
      AND levenshtein(a.name, b.name) <= 1
), reached AS (
    SELECT id_cliente, id_cliente AS origin FROM named
    UNION
    SELECT other, origin FROM reached JOIN links USING (id_cliente)
)
SELECT id_cliente, min(origin) AS master_id, count(*) AS group_size
FROM reached
GROUP BY id_cliente
