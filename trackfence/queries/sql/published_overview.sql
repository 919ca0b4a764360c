-- Row counts and date ranges of the published tables.
SELECT 'location' AS kind, count(*) AS n_rows, min(fix_date) AS first_date, max(fix_date) AS last_date
FROM published_locations
UNION ALL
SELECT 'movement', count(*), min(start_date), max(start_date) FROM published_movements
