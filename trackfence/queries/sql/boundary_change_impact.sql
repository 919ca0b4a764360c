-- What each draft boundary would keep, withhold and release.
WITH candidates AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT 'movement' AS kind, project_id, geom.coords[1] AS tail, geom.coords[2] AS head
        FROM movements WHERE distance > 0
        UNION ALL
        SELECT 'location', project_id, if(geom IS NULL, NULL, {'lon': geom.lon, 'lat': geom.lat}) AS spot, spot
        FROM locations WHERE status IS NULL
    ) SEMI JOIN boundary_drafts USING (project_id)
), probes AS (
    SELECT *, unnest(['sphere', 'draft']) AS chart FROM candidates
), inside AS (
    SELECT id, bool_or(contained AND chart = 'sphere') AS present, bool_or(contained AND chart = 'draft') AS draft
    FROM verdicts v GROUP BY id
), drafts AS (
    SELECT project_id, area IS NULL AS lifted, unnest(['location', 'movement']) AS kind FROM boundary_drafts
), judged AS (
    SELECT project_id, kind, id, lifted OR draft IS TRUE AS after,
           CASE fence WHEN 'area' THEN present IS TRUE WHEN 'null_area' THEN true ELSE kind = 'location' END AS before
    FROM drafts LEFT JOIN candidates USING (project_id, kind) LEFT JOIN inside USING (id)
    LEFT JOIN fences f USING (project_id)
)
SELECT project_id, kind,
       count(id) FILTER (before AND after) AS n_kept, count(id) FILTER (before AND NOT after) AS n_withheld,
       count(id) FILTER (after AND NOT before) AS n_released, count(id) FILTER (NOT (before OR after)) AS n_neither
FROM judged GROUP BY ALL
