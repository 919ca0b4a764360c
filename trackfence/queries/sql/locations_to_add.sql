-- The fixes that the next sync will publish.
SELECT project_id, animal_id, fix_id, fix_date, geom.lat AS lat, geom.lon AS lon
FROM showable_locations l ANTI JOIN location_ledger USING (fix_id)
