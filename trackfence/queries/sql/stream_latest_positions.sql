-- Each animal's newest position that may be shown.
SELECT DISTINCT ON (project_id, animal_id) project_id, animal_id, fix_id, fix_date, geom.lon AS lon, geom.lat AS lat
FROM showable_locations l WHERE geom IS NOT NULL ORDER BY fix_date DESC, fix_id DESC
