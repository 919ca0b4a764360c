-- The fixes that are on the other side of the border from the one before.
SELECT project_id, animal_id, fix_id, fix_date, if(contained, 'entry', 'exit') AS direction,
       lag(fix_id) OVER track AS previous_fix_id
FROM tested_locations l WHERE status IS NULL AND contained IS NOT NULL
WINDOW track AS (PARTITION BY project_id, animal_id ORDER BY fix_date, fix_id)
QUALIFY contained != lag(contained) OVER track
