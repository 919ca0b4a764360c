-- Each animal's fixes across source, ledger and published table.
WITH items AS (
    SELECT project_id, animal_id, unnest([
        'source_rows',
        CASE WHEN status IS NOT NULL THEN 'hidden' WHEN fence = 'area' AND geom IS NULL THEN 'undecided'
             WHEN NOT contained THEN 'outside' ELSE 'publishable' END
    ]) AS item FROM tested_locations l
    UNION ALL SELECT project_id, animal_id, 'tracked' FROM locations JOIN location_ledger USING (fix_id)
    UNION ALL SELECT project_id, animal_id, 'published_rows' FROM published_locations
)
SELECT project_id, animal_id,
       count(*) FILTER (item = 'source_rows') AS source_rows,
       count(*) FILTER (item = 'hidden') AS hidden,
       count(*) FILTER (item = 'undecided') AS undecided,
       count(*) FILTER (item = 'outside') AS outside,
       count(*) FILTER (item = 'publishable') AS publishable,
       count(*) FILTER (item = 'tracked') AS tracked,
       count(*) FILTER (item = 'published_rows') AS published_rows,
       published_rows - tracked AS difference
FROM items GROUP BY project_id, animal_id
