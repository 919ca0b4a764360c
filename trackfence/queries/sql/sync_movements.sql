-- The published movements after one sync.
SELECT row_id, project_id, animal_id, start_date, end_date, duration, distance, speed,
       coalesce(duration_t, a.label) AS duration_t, coalesce(distance_t, b.label) AS distance_t,
       coalesce(speed_t, c.label) AS speed_t,
       geom.coords[1].lon AS lon1, geom.coords[1].lat AS lat1, geom.coords[-1].lon AS lon2, geom.coords[-1].lat AS lat2,
       is_new
FROM (
    SELECT *, false AS is_new
    FROM published_movements ANTI JOIN movements_to_remove r USING (project_id, animal_id, start_date, end_date)
    UNION ALL
    SELECT *, true FROM new_movements n
)
JOIN labels_of_values a ON a.value = duration
JOIN labels_of_values b ON b.value = distance
JOIN labels_of_values c ON c.value = speed
