-- The fixes outside their area.
SELECT fix_id, project_id, animal_id, fix_date FROM tested_locations l WHERE NOT contained
