-- The source movements with their sort of boundary, and whether its area contains them.
WITH probes AS (
    SELECT (project_id, animal_id, start_date, end_date) AS id, 'sphere' AS chart, project_id,
           geom.coords[1] AS tail, geom.coords[2] AS head
    FROM movements
)
SELECT m.*, coalesce(fence, 'no_row') AS fence, v.contained, v.ends_inside
FROM movements m
LEFT JOIN fences f USING (project_id)
LEFT JOIN verdicts v ON v.id = (m.project_id, animal_id, start_date, end_date)
