-- The movements whose project has a boundary row.
SELECT project_id, animal_id, start_date, end_date, fence FROM movements JOIN fences f USING (project_id)
