-- The location ledger with the additions of the next sync.
SELECT * FROM location_ledger UNION ALL SELECT fix_id FROM new_locations n
