-- Each published fix that has a point, once.
SELECT row_id, project_id, animal_id, fix_id, fix_date, geom.lon AS lon, geom.lat AS lat
FROM published_locations WHERE geom IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY fix_id)
