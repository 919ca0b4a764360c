-- The source fixes that are in the ledger.
SELECT fix_id, project_id, animal_id, fix_date, status FROM locations JOIN location_ledger USING (fix_id)
