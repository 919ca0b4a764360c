-- Each animal's movements across source, ledger and published table.
WITH items AS (
    SELECT project_id, animal_id, unnest([
        'source_rows',
        CASE WHEN distance <= 0 THEN 'degenerate' WHEN fence = 'no_row' THEN 'no_boundary'
             WHEN duration + distance + speed IS NULL OR (fence = 'area' AND geom IS NULL) THEN 'undecided'
             WHEN NOT contained THEN 'outside' ELSE 'publishable' END
    ]) AS item FROM tested_movements m
    UNION ALL SELECT project_id, animal_id, 'tracked' FROM movement_ledger
    UNION ALL SELECT project_id, animal_id, 'published_rows' FROM published_movements
)
SELECT project_id, animal_id,
       count(*) FILTER (item = 'source_rows') AS source_rows,
       count(*) FILTER (item = 'degenerate') AS degenerate,
       count(*) FILTER (item = 'no_boundary') AS no_boundary,
       count(*) FILTER (item = 'undecided') AS undecided,
       count(*) FILTER (item = 'outside') AS outside,
       count(*) FILTER (item = 'publishable') AS publishable,
       count(*) FILTER (item = 'tracked') AS tracked,
       count(*) FILTER (item = 'published_rows') AS published_rows,
       published_rows - tracked AS difference
FROM items GROUP BY project_id, animal_id
