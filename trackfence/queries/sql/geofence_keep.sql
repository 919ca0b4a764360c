-- The fixes that their boundary lets through.
SELECT fix_id, project_id, animal_id, fix_date FROM tested_locations l WHERE fence != 'area' OR contained
