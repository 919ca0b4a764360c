-- The source fixes.
SELECT fix_id, project_id, animal_id, fix_date, geom.lon AS lon, geom.lat AS lat, geom.srid AS srid, status
FROM locations
