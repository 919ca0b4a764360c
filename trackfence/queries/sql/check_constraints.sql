-- The missing values and repeated keys of each table.
WITH keys (table_name, copies, incomplete) AS (
    SELECT 'locations', count(*), count(*) FILTER ('' || fix_id || project_id || animal_id || fix_date IS NULL)
    FROM locations GROUP BY fix_id
    UNION ALL
    SELECT 'movements', count(*),
           count(*) FILTER ('' || project_id || animal_id || start_date || end_date || duration || distance
               || speed IS NULL)
    FROM movements GROUP BY project_id, animal_id, start_date, end_date
    UNION ALL
    SELECT 'boundaries', count(*), count(*) FILTER ('' || project_id IS NULL)
    FROM boundaries GROUP BY project_id
    UNION ALL
    SELECT 'location_ledger', count(*), count(*) FILTER ('' || fix_id IS NULL)
    FROM location_ledger GROUP BY fix_id
    UNION ALL
    SELECT 'movement_ledger', count(*),
           count(*) FILTER ('' || project_id || animal_id || start_date || end_date IS NULL)
    FROM movement_ledger GROUP BY project_id, animal_id, start_date, end_date
    UNION ALL
    SELECT 'published_locations', count(*),
           count(*) FILTER ('' || row_id || fix_id || project_id || animal_id || fix_date IS NULL)
    FROM published_locations GROUP BY fix_id
    UNION ALL
    SELECT 'published_movements', count(*),
           count(*) FILTER ('' || row_id || project_id || animal_id || start_date || end_date || duration || distance
               || speed IS NULL)
    FROM published_movements GROUP BY project_id, animal_id, start_date, end_date
), names AS (
    SELECT unnest([
        'locations', 'movements', 'boundaries', 'location_ledger', 'movement_ledger', 'published_locations',
        'published_movements'
    ]) AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, coalesce(sum(incomplete), 0)::BIGINT AS null_rows,
       count(*) FILTER (copies > 1) AS repeated_keys, n_rows - count(copies) AS surplus_rows,
       null_rows + repeated_keys = 0 AS passed
FROM names LEFT JOIN keys USING (table_name) GROUP BY table_name
