-- The published movements with the additions of the next sync.
SELECT * EXCLUDE (geom),
       geom.coords[1].lon AS lon1, geom.coords[1].lat AS lat1, geom.coords[-1].lon AS lon2, geom.coords[-1].lat AS lat2,
       geom.srid AS srid
FROM (FROM published_movements UNION ALL FROM new_movements n)
