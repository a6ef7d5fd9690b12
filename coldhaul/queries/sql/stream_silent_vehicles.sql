WITH heard AS (
    SELECT DISTINCT record.kinesis.partition_key AS vehiculo, recibido AS last_heard
    FROM (SELECT recibido, unnest(records) AS record FROM sobres)
), gaps AS (
    SELECT *, lead(last_heard) OVER (PARTITION BY vehiculo ORDER BY last_heard) AS heard_again,
           (SELECT max(recibido) FROM sobres) AS latest
    FROM heard
    WHERE vehiculo IS NOT NULL
)
SELECT vehiculo, last_heard, heard_again,
       epoch(coalesce(heard_again, latest) - last_heard) / 60 AS silent_minutes
FROM gaps
WHERE coalesce(heard_again, latest) > last_heard + INTERVAL 30 MINUTE
