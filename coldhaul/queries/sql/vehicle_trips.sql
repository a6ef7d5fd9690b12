WITH legs AS (
    SELECT vehiculo, timestamp, epoch(timestamp - lag(timestamp) OVER in_order) AS gap,
           2 * 6371 * asin(sqrt(
               sin(radians(latitud - lag(latitud) OVER in_order) / 2) ^ 2
               + cos(radians(latitud)) * cos(radians(lag(latitud) OVER in_order))
                 * sin(radians(longitud - lag(longitud) OVER in_order) / 2) ^ 2)) AS km
    FROM points
    WINDOW in_order AS (PARTITION BY vehiculo ORDER BY timestamp)
)
SELECT vehiculo, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS points,
       count(*) FILTER (speed > 150) AS jumps, sum(if(speed <= 150, km, 0)) AS distance_km,
       sum(if(speed < 2, gap / 60, 0)) AS idle_minutes
FROM (SELECT *, if(gap <= 900, km / gap * 3600, NULL) AS speed,
             count(*) FILTER (gap > 900) OVER (PARTITION BY vehiculo ORDER BY timestamp) AS trip
      FROM legs)
GROUP BY vehiculo, trip
