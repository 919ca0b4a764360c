-- The labels of the published movements once the missing ones are filled.
SELECT row_id, coalesce(duration_t, a.label) AS duration_t, coalesce(distance_t, b.label) AS distance_t,
       coalesce(speed_t, c.label) AS speed_t
FROM published_movements
JOIN labels_of_values a ON a.value = duration
JOIN labels_of_values b ON b.value = distance
JOIN labels_of_values c ON c.value = speed
