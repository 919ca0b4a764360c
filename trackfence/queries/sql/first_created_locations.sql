-- The first ten published fixes.
SELECT * EXCLUDE (geom), geom.lon AS lon, geom.lat AS lat, geom.srid AS srid
FROM published_locations ORDER BY row_id LIMIT 10
