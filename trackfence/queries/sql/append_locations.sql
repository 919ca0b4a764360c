-- The published locations with the additions of the next sync.
SELECT * EXCLUDE (geom), geom.lon AS lon, geom.lat AS lat, geom.srid AS srid
FROM (FROM published_locations UNION ALL FROM new_locations n)
