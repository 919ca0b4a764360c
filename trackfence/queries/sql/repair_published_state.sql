-- The first published copy of each key.
SELECT 'location' AS kind, min(row_id) AS row_id, count(*) - 1 AS copies_deleted, count(l.fix_id) = 0 AS newly_tracked
FROM published_locations LEFT JOIN location_ledger l USING (fix_id) GROUP BY fix_id
UNION ALL
SELECT 'movement', min(row_id), count(*) - 1, count(l.end_date) = 0
FROM published_movements LEFT JOIN tracked_movement_keys l USING (project_id, animal_id, start_date, end_date)
GROUP BY project_id, animal_id, start_date, end_date
