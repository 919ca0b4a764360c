-- The first ten published movements.
SELECT * EXCLUDE (geom),
       geom.coords[1].lon AS lon1, geom.coords[1].lat AS lat1, geom.coords[-1].lon AS lon2, geom.coords[-1].lat AS lat2,
       geom.srid AS srid
FROM published_movements ORDER BY row_id LIMIT 10
