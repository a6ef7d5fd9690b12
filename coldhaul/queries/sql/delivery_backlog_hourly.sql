WITH hours AS (
    SELECT zona, day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT zona, hora_programada::DATE AS day FROM entregas)
    WHERE day IS NOT NULL
), pairs AS (
    SELECT h.*, hora_programada,
           hora_programada < hour_start AND coalesce(hora_real > hour_start, true) AS is_overdue
    FROM hours AS h
    JOIN deliveries AS d ON d.zona IS NOT DISTINCT FROM h.zona
)
SELECT zona, hour_start,
       count(*) FILTER (date_trunc('hour', hora_programada) = hour_start) AS due,
       count(*) FILTER (is_overdue) AS overdue,
       count(*) FILTER (is_overdue AND hora_programada >= hour_start - INTERVAL 24 HOUR)
           AS overdue_recent
FROM pairs
GROUP BY ALL
