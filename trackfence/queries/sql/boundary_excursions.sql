-- Each run of an animal's visible fixes outside its area.
SELECT project_id, animal_id, arg_min(fix_id, place) AS first_fix_id, min(fix_date) AS left_at,
       max(fix_date) AS last_outside_at, arg_max_null(next_date, place) AS returned_at, count(*) AS n_fixes
FROM (
    SELECT *, row_number() OVER track AS place, lead(fix_date) OVER track AS next_date,
           sum(contained::INT) OVER track AS trip
    FROM tested_locations l WHERE status IS NULL AND contained IS NOT NULL
    WINDOW track AS (PARTITION BY project_id, animal_id ORDER BY fix_date, fix_id)
)
WHERE NOT contained GROUP BY project_id, animal_id, trip
