-- What one sync does to each kind of row.
WITH gone_fixes AS (FROM locations_to_remove r), gone_movements AS (FROM movements_to_remove r), removals AS (
    SELECT 'location' AS kind, (SELECT count(*) FROM gone_fixes) AS retracted, count(*) AS rows_deleted
    FROM published_locations SEMI JOIN gone_fixes USING (fix_id)
    UNION ALL
    SELECT 'movement', (SELECT count(*) FROM gone_movements), count(*)
    FROM published_movements SEMI JOIN gone_movements USING (project_id, animal_id, start_date, end_date)
)
SELECT kind, retracted, rows_deleted, quarantined, added,
       ledger_rows - retracted AS ledger_rows, published_rows - rows_deleted AS published_rows
FROM removals JOIN apply_additions a USING (kind)
