-- The pairs of animals within 200 metres and ten minutes of each other, by a plain range join.
WITH fixes AS (
    SELECT project_id, animal_id, fix_date, radians(geom.lon) AS lon, radians(geom.lat) AS lat
    FROM locations WHERE status IS NULL AND geom IS NOT NULL
)
SELECT a.project_id AS project_a, a.animal_id AS animal_a, b.project_id AS project_b, b.animal_id AS animal_b,
       count(*) AS n_meetings, min(least(a.fix_date, b.fix_date)) AS first_met,
       max(least(a.fix_date, b.fix_date)) AS last_met
FROM fixes a JOIN fixes b ON b.fix_date BETWEEN a.fix_date - INTERVAL 600 SECONDS AND a.fix_date + INTERVAL 600 SECONDS
WHERE (a.project_id, a.animal_id) < (b.project_id, b.animal_id)
  AND sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2 <= sin(100 / 6371008.8) ^ 2
GROUP BY ALL
