-- The source fixes with their sort of boundary, and whether its area contains them.
WITH probes AS (SELECT fix_id AS id, 'sphere' AS chart, project_id, geom AS tail, geom AS head FROM locations)
SELECT l.*, coalesce(fence, 'no_row') AS fence, v.contained
FROM locations l LEFT JOIN fences f USING (project_id) LEFT JOIN verdicts v ON v.id = l.fix_id
