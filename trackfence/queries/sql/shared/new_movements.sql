-- The movements that a sync appends, as published rows without labels.
SELECT (SELECT coalesce(max(row_id), 0) FROM published_movements)
           + row_number() OVER (ORDER BY project_id, animal_id, start_date, end_date) AS row_id,
       project_id, animal_id, start_date, end_date, duration::FLOAT AS duration, distance::FLOAT AS distance,
       speed::FLOAT AS speed, NULL::VARCHAR AS duration_t, NULL::VARCHAR AS distance_t, NULL::VARCHAR AS speed_t, geom
FROM showable_movements m ANTI JOIN movement_ledger USING (project_id, animal_id, start_date, end_date)
WHERE complete
