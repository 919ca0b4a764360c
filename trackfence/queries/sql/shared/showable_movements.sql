-- The movements of opted-in projects that may be shown. Only complete ones can be stored.
SELECT *, duration IS NOT NULL AND speed IS NOT NULL AS complete FROM tested_movements m
WHERE project_id IN (SELECT project_id FROM opted_projects) AND distance > 0 AND (fence = 'null_area' OR contained)
