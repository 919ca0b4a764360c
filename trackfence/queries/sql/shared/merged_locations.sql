-- The source fixes after the whole feed, with the last change of each.
SELECT * FROM (
    SELECT DISTINCT ON (fix_id) * FROM (FROM locations UNION ALL BY NAME FROM location_changes)
    ORDER BY change_id DESC NULLS LAST
)
WHERE op IS DISTINCT FROM 'delete'
