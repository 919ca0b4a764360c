-- The visible fixes.
SELECT fix_id, project_id, animal_id, fix_date FROM locations WHERE status IS NULL
