-- What one sync deletes, inserts and labels.
SELECT kind, op, row_id, project_id, animal_id, fix_id, fix_date, start_date, end_date, duration, distance, speed,
       duration_t, distance_t, speed_t, lon1, lat1, lon2, lat2
FROM (
    SELECT 'location' AS kind, 'delete' AS op, fix_id FROM locations_to_remove r
    UNION ALL BY NAME
    SELECT 'movement' AS kind, 'delete' AS op, * FROM movements_to_remove r
    UNION ALL BY NAME
    SELECT 'location' AS kind, 'insert' AS op, *, lon AS lon1, lat AS lat1 FROM sync_locations s WHERE is_new
    UNION ALL BY NAME
    SELECT 'movement' AS kind, 'insert' AS op, * FROM sync_movements s WHERE is_new
    UNION ALL BY NAME
    SELECT 'movement' AS kind, 'label' AS op, row_id, project_id, animal_id, start_date, end_date,
           duration_t, distance_t, speed_t
    FROM sync_movements s
    WHERE row_id IN (SELECT row_id FROM published_movements WHERE duration_t || distance_t || speed_t IS NULL)
)
