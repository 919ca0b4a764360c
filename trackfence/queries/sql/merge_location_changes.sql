-- The source fixes after the feed.
SELECT fix_id, project_id, animal_id, fix_date, geom.lon AS lon, geom.lat AS lat, status FROM merged_locations m
