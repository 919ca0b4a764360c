-- The source fixes in the published layout.
SELECT project_id, animal_id, fix_date, fix_id, geom.lon AS lon, geom.lat AS lat, geom.srid AS srid FROM locations
