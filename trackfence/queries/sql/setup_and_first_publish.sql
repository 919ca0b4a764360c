-- What a first sync puts on the map for each animal.
SELECT project_id, animal_id, coalesce(n_locations, 0) AS n_locations, coalesce(n_movements, 0) AS n_movements,
       first_fix_date, last_fix_date
FROM (
    SELECT project_id, animal_id, count(*) AS n_locations, min(fix_date) AS first_fix_date,
           max(fix_date) AS last_fix_date
    FROM showable_locations l GROUP BY ALL
) FULL JOIN (
    SELECT project_id, animal_id, count(*) AS n_movements FROM showable_movements m WHERE complete GROUP BY ALL
) USING (project_id, animal_id)
