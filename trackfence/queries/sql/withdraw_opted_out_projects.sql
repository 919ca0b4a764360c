-- The effect of taking down the projects that are not opted in.
WITH fix_ids AS (
    SELECT fix_id NOT IN (SELECT fix_id FROM published_locations SEMI JOIN opted_projects USING (project_id))
           AND (fix_id IN (SELECT fix_id FROM published_locations)
                OR fix_id IN (SELECT fix_id FROM locations ANTI JOIN opted_projects USING (project_id))) AS leaves
    FROM location_ledger
), keys AS (
    SELECT 'location' AS kind, count(*) FILTER (leaves) AS keys_untracked, count(*) FILTER (NOT leaves) AS ledger_rows
    FROM fix_ids
    UNION ALL
    SELECT 'movement', count(DISTINCT key) FILTER (leaves), count(*) FILTER (NOT leaves)
    FROM (SELECT l AS key, project_id NOT IN (FROM opted_projects) AS leaves FROM movement_ledger l)
), shown AS (
    SELECT kind, project_id, project_id IN (FROM opted_projects) AS stays
    FROM (
        SELECT 'location' AS kind, project_id FROM published_locations
        UNION ALL
        SELECT 'movement', project_id FROM published_movements
    )
)
SELECT kind, count(DISTINCT project_id) FILTER (NOT stays) AS n_projects, count(*) FILTER (NOT stays) AS rows_deleted,
       keys_untracked, count(*) FILTER (stays) AS published_rows, ledger_rows
FROM keys LEFT JOIN shown USING (kind) GROUP BY kind, keys_untracked, ledger_rows
