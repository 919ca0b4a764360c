-- Each animal's tracked, visible fixes.
SELECT project_id, animal_id, count(*) AS n_fixes
FROM locations JOIN location_ledger USING (fix_id)
WHERE project_id IN (SELECT project_id FROM opted_projects) AND status IS NULL GROUP BY ALL
