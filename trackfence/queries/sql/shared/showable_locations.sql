-- The fixes of opted-in projects that may be shown.
SELECT * FROM tested_locations l
WHERE project_id IN (SELECT project_id FROM opted_projects) AND status IS NULL AND (fence != 'area' OR contained)
