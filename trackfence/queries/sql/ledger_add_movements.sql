-- The movement ledger with the additions of the next sync.
SELECT * FROM movement_ledger UNION ALL SELECT project_id, animal_id, start_date, end_date FROM new_movements n
