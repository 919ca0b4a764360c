-- The labels that the source movements would get.
SELECT project_id, animal_id, start_date, end_date, a.label AS duration_t, b.label AS distance_t, c.label AS speed_t
FROM movements
LEFT JOIN labels_of_values a ON a.value = duration::FLOAT
LEFT JOIN labels_of_values b ON b.value = distance::FLOAT
LEFT JOIN labels_of_values c ON c.value = speed::FLOAT
