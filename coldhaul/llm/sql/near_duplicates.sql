WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words
        ELSE list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)])
    END AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
