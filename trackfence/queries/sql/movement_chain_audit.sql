-- The movement keys on which the source and its visible fixes disagree.
WITH expected AS (
    SELECT project_id, animal_id, fix_date AS start_date,
           lead(fix_date) OVER (PARTITION BY project_id, animal_id ORDER BY fix_date) AS end_date
    FROM locations WHERE status IS NULL QUALIFY end_date > start_date
), actual AS (
    SELECT project_id, animal_id, start_date, end_date FROM movements
)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM actual)
UNION ALL
SELECT *, 'unexpected' FROM (FROM actual EXCEPT FROM expected)
