-- The outcome of loading each handed-over movement.
WITH checked AS (
    SELECT t.*, CASE WHEN t.project_id IS NULL OR t.animal_id IS NULL THEN 'bad_key'
                     WHEN t.start_date IS NULL OR t.end_date IS NULL THEN 'bad_time'
                     WHEN (isfinite(duration) AND isfinite(distance) AND isfinite(speed)) IS NOT TRUE THEN 'bad_measure'
                     WHEN vertices IS NULL THEN 'bad_line'
                     WHEN l.project_id IS NOT NULL THEN 'tracked' END AS refusal
    FROM parsed_transfers t LEFT JOIN tracked_movement_keys l USING (project_id, animal_id, start_date, end_date)
    WHERE kind = 'movement'
), loaded AS (
    SELECT transfer_id, project_id, animal_id, start_date, end_date, duration, distance, speed,
           len(vertices)::INT AS n_vertices,
           vertices[1][1] AS lon1, vertices[1][2] AS lat1, vertices[-1][1] AS lon2, vertices[-1][2] AS lat2
    FROM checked WHERE refusal IS NULL
    QUALIFY transfer_id = min(transfer_id) OVER (PARTITION BY project_id, animal_id, start_date, end_date)
)
SELECT transfer_id, coalesce(refusal, if(n_vertices IS NULL, 'repeat', 'loaded')) AS outcome,
       loaded.* EXCLUDE (transfer_id)
FROM checked LEFT JOIN loaded USING (transfer_id)
