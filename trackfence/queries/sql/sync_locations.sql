-- The published fixes after one sync.
SELECT row_id, project_id, animal_id, fix_date, fix_id, geom.lon AS lon, geom.lat AS lat, is_new
FROM (
    SELECT *, false AS is_new FROM published_locations ANTI JOIN locations_to_remove r USING (fix_id)
    UNION ALL
    SELECT *, true FROM new_locations n
)
