-- The labels that no longer match their measure.
SELECT row_id, measure, stored_label, label AS expected_label
FROM (
    SELECT row_id, unnest(['duration', 'distance', 'speed']) AS measure, unnest([duration, distance, speed]) AS value,
           unnest([duration_t, distance_t, speed_t]) AS stored_label
    FROM published_movements
) JOIN labels_of_values l USING (value)
WHERE stored_label != label
