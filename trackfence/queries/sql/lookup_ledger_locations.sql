-- Each tracked id with its source fix.
SELECT fix_id, project_id, animal_id, fix_date, status, s.fix_id IS NOT NULL AS in_source
FROM location_ledger LEFT JOIN locations s USING (fix_id)
