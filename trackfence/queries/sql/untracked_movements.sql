-- The source movements that are not in the ledger.
SELECT project_id, animal_id, start_date, end_date
FROM movements ANTI JOIN movement_ledger USING (project_id, animal_id, start_date, end_date)
