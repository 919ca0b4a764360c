-- The tracked movements that the next sync will retract.
SELECT project_id, animal_id, start_date, end_date, if(fence IS NULL, 'deleted', 'outside') AS reason
FROM tracked_movement_keys l LEFT JOIN tested_movements m USING (project_id, animal_id, start_date, end_date)
WHERE fence IS NULL OR NOT contained
