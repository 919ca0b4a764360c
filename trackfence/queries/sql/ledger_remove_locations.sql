-- The location ledger without the retractions of the next sync.
SELECT * FROM location_ledger EXCEPT SELECT fix_id FROM locations_to_remove r
