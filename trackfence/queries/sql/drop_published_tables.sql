-- The tables that are left before, between and after the two drops.
WITH sizes(table_name, dropped_at, n_rows, n_keys) AS (
    SELECT 'published_locations', 1, count(*), count(DISTINCT fix_id) FROM published_locations
    UNION ALL
    SELECT 'published_movements', 2, count(*), count(DISTINCT (project_id, animal_id, start_date, end_date))
    FROM published_movements
    UNION ALL
    SELECT 'location_ledger', 3, count(DISTINCT fix_id), count(DISTINCT fix_id) FROM location_ledger
    UNION ALL
    SELECT 'movement_ledger', 3, count(*), count(*) FROM tracked_movement_keys k
)
SELECT stage, table_name, stage < dropped_at AS present, if(present, n_rows, NULL) AS n_rows,
       if(present, n_keys, NULL) AS n_keys
FROM (SELECT *, unnest([0, 1, 2]) AS stage FROM sizes)
