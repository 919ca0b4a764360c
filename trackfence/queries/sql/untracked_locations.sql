-- The source locations that are not in the ledger.
SELECT fix_id, project_id, animal_id, fix_date
FROM locations ANTI JOIN location_ledger USING (fix_id)
