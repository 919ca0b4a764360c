-- The fixes of opted-in projects.
SELECT fix_id, project_id, animal_id, fix_date
FROM locations WHERE project_id IN (SELECT project_id FROM opted_projects)
