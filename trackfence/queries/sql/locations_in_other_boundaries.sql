-- Each animal's visible fixes inside the areas of other projects.
WITH extents AS (
    SELECT project_id, min(vertex.lat) - 1 AS south, max(vertex.lat) + 1 AS north
    FROM area_vertices v WHERE chart = 'sphere' GROUP BY ALL
), probes AS (
    SELECT fix_id AS id, 'sphere' AS chart, e.project_id, geom AS tail, geom AS head
    FROM locations l JOIN extents e ON geom.lat BETWEEN south AND north AND l.project_id != e.project_id
    WHERE status IS NULL
)
SELECT l.project_id, animal_id, v.project_id AS area_project_id,
       count(*) AS n_fixes, min(fix_date) AS first_fix_date, max(fix_date) AS last_fix_date
FROM locations l JOIN verdicts v ON v.id = fix_id AND contained GROUP BY ALL
