-- The fixes that may be shown after the whole feed.
WITH visible AS MATERIALIZED (
    FROM merged_locations m WHERE project_id IN (SELECT project_id FROM opted_projects) AND status IS NULL
), probes AS (
    SELECT fix_id AS id, 'sphere' AS chart, project_id, geom AS tail, geom AS head FROM visible
)
SELECT fix_id, visible.project_id, animal_id, fix_date, geom.lon AS lon, geom.lat AS lat, change_id
FROM visible LEFT JOIN fences f USING (project_id) LEFT JOIN verdicts v ON v.id = fix_id
WHERE fence IS DISTINCT FROM 'area' OR contained
