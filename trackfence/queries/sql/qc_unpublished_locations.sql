-- The visible, untracked fixes of opted-in projects.
SELECT fix_id, project_id, animal_id, fix_date, geom.lon AS lon, geom.lat AS lat
FROM locations ANTI JOIN location_ledger USING (fix_id)
WHERE project_id IN (SELECT project_id FROM opted_projects) AND status IS NULL
