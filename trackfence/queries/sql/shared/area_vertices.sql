-- Every vertex of every ring. The chart is the present boundary on the sphere, the same on the longitude-latitude
-- plane, or the draft boundary on the sphere.
WITH areas AS (
    SELECT unnest(['sphere', 'plane']) AS chart, project_id, area FROM boundaries
    UNION ALL
    SELECT 'draft', project_id, area FROM boundary_drafts
), rings AS (
    SELECT chart, project_id, area.polygons[1][1][1].lon AS first_lon,
           unnest(flatten(area.polygons)) AS ring, generate_subscripts(flatten(area.polygons), 1) AS ring_no
    FROM areas
)
SELECT chart, project_id, first_lon, ring_no, unnest(ring) AS vertex, generate_subscripts(ring, 1) AS vertex_no
FROM rings
