-- The published locations without the retractions of the next sync.
SELECT * EXCLUDE (geom), geom.lon AS lon, geom.lat AS lat, geom.srid AS srid
FROM published_locations ANTI JOIN locations_to_remove r USING (fix_id)
