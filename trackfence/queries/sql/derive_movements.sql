-- The steps between the visible fixes that are left after the feed.
WITH instants AS (
    SELECT DISTINCT ON (project_id, animal_id, fix_date) * FROM merged_locations m WHERE status IS NULL ORDER BY fix_id
), steps AS (
    SELECT project_id, animal_id, lag(fix_date) OVER track AS start_date, fix_date AS end_date,
           if(geom IS NULL, NULL, lag(geom) OVER track) AS a, if(a IS NULL, NULL, geom) AS b
    FROM instants
    WINDOW track AS (PARTITION BY project_id, animal_id ORDER BY fix_date)
)
SELECT project_id, animal_id, start_date, end_date, (epoch_us(end_date) - epoch_us(start_date)) / 3.6e9 AS duration,
       2 * 6371008.8 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
       )) AS distance,
       distance / duration AS speed, a.lon AS lon1, a.lat AS lat1, b.lon AS lon2, b.lat AS lat2
FROM steps
WHERE start_date IS NOT NULL
