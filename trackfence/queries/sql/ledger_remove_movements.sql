-- The movement ledger without the retractions of the next sync.
SELECT * FROM movement_ledger ANTI JOIN movements_to_remove r USING (project_id, animal_id, start_date, end_date)
