-- Each animal's distance and speed per day.
WITH days AS (
    SELECT project_id, animal_id, start_date::DATE AS travel_date, count(*) AS n_movements,
           sum(distance::DOUBLE) AS distance, sum(duration::DOUBLE) AS duration, max(speed) AS max_speed
    FROM (SELECT DISTINCT ON (project_id, animal_id, start_date, end_date) * FROM published_movements ORDER BY row_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (max_speed), if(duration > 0, distance / duration, NULL) AS mean_speed, max_speed,
       sum(distance)
           OVER (PARTITION BY project_id, animal_id ORDER BY travel_date RANGE INTERVAL 6 DAYS PRECEDING) AS distance_7d
FROM days
