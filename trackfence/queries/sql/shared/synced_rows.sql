-- Both published tables after a sync, with their keys as text and whether those are tracked.
SELECT 'location' AS kind, project_id, animal_id, is_new, fix_id::VARCHAR AS key,
       bool_or(is_new) OVER (PARTITION BY fix_id) OR fix_id IN (FROM location_ledger) AS tracked
FROM sync_locations s
UNION ALL
SELECT 'movement', project_id, animal_id, is_new, to_json((project_id, animal_id, start_date, end_date))::VARCHAR,
       is_new OR l.project_id IS NOT NULL
FROM sync_movements s LEFT JOIN tracked_movement_keys l USING (project_id, animal_id, start_date, end_date)
