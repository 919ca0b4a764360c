-- Quality counts per project and day.
SELECT project_id, fix_date::DATE AS fix_day, count(*) AS n_fixes, count(status) AS hidden,
       count(*) FILTER (status IS NULL AND geom IS NULL) AS no_point,
       count(*) FILTER (status IS NULL AND NOT contained) AS outside
FROM tested_locations l GROUP BY ALL
