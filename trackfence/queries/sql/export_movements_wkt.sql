-- The source movements as they must come back from a CSV export.
SELECT * EXCLUDE (geom),
       'LINESTRING (' || array_to_string([v.lon || ' ' || v.lat FOR v IN geom.coords], ', ') || ')' AS wkt,
       geom.coords[1].lon AS lon1, geom.coords[1].lat AS lat1, geom.coords[-1].lon AS lon2, geom.coords[-1].lat AS lat2
FROM movements
