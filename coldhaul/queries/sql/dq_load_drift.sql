WITH typed AS (
    SELECT carga, estado, as_number(monto) AS monto, as_time(fecha) AS fecha FROM load_rows
    UNION ALL
    SELECT NULL, estado, monto, fecha FROM typed_orders
), shares AS (
    SELECT carga, trait, bucket, count(*) AS seen,
           count(*) / sum(count(*)) OVER (PARTITION BY carga, trait) AS share
    FROM (SELECT carga, estado AS status, hour(fecha)::VARCHAR AS hour,
                 list_max([x FOR x IN [0, 10, 20, 50, 100, 200, 500, 1000, 10000] IF x <= monto])
                     ::VARCHAR AS amount
          FROM typed)
    UNPIVOT INCLUDE NULLS (bucket FOR trait IN (status, amount, hour))
    GROUP BY carga, trait, bucket
), compared AS (
    SELECT s.*, coalesce(u.share, 0) AS usual
    FROM shares AS s
    LEFT JOIN shares AS u
        ON u.carga IS NULL AND u.trait = s.trait AND u.bucket IS NOT DISTINCT FROM s.bucket
    WHERE s.carga IS NOT NULL
)
SELECT carga, trait, (sum(seen) OVER whole)::BIGINT AS row_count,
       1 - sum(least(share, usual)) OVER whole AS distance,
       bucket AS top_bucket, share AS top_share, usual AS top_usual_share
FROM compared
WINDOW whole AS (PARTITION BY carga, trait)
QUALIFY row_number() OVER (PARTITION BY carga, trait ORDER BY usual - share, bucket NULLS FIRST) = 1
