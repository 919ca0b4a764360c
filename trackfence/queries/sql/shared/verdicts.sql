-- Test each row of `probes` (id, chart, project_id, tail, head) against all edges of an area; a point has equal
-- ends. A gnomonic projection makes great circles straight, and an eastward ray counts crossings. This presumes
-- that nothing touches a border, apart from points on a level edge of the plane.
WITH centres AS (
    SELECT chart, project_id, any_value(first_lon) AS first_lon, radians(avg(vertex.lat)) AS lat0,
           atan2(avg(sin(radians(vertex.lon))), avg(cos(radians(vertex.lon)))) AS lon0
    FROM area_vertices GROUP BY ALL
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, * FROM probes WHERE tail IS NOT NULL
), positions AS (
    SELECT chart, project_id, false AS is_probe, ring_no AS n, vertex_no, vertex FROM area_vertices
    UNION ALL SELECT chart, project_id, true, n, 1, {'lon': tail.lon, 'lat': tail.lat} FROM numbered
    UNION ALL SELECT chart, project_id, true, n, 2, {'lon': head.lon, 'lat': head.lat} FROM numbered
), projected AS MATERIALIZED (
    SELECT chart, project_id, is_probe, n, vertex_no, radians(vertex.lat) AS phi, radians(vertex.lon) - lon0 AS turn,
           greatest(sin(lat0) * sin(phi) + cos(lat0) * cos(phi) * cos(turn), 0) AS depth,
           CASE WHEN chart = 'plane' THEN vertex.lon - 360 * floor((vertex.lon - first_lon + 180) / 360)
                WHEN depth > 0 THEN cos(phi) * sin(turn) / depth ELSE 1e9 END AS x,
           CASE WHEN chart = 'plane' THEN vertex.lat
                WHEN depth > 0 THEN (cos(lat0) * sin(phi) - sin(lat0) * cos(phi) * cos(turn)) / depth ELSE 1e9 END AS y
    FROM positions JOIN centres USING (chart, project_id)
), segments AS MATERIALIZED (
    SELECT chart, project_id, is_probe, n, x AS x1, y AS y1, lead(x) OVER along AS x2, lead(y) OVER along AS y2
    FROM projected
    WINDOW along AS (PARTITION BY chart, project_id, is_probe, n ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
), pairs AS (
    SELECT p.n,
           (e.x2 - e.x1) * (p.y1 - e.y1) - (e.y2 - e.y1) * (p.x1 - e.x1) AS tail_side,
           (e.x2 - e.x1) * (p.y2 - e.y1) - (e.y2 - e.y1) * (p.x2 - e.x1) AS head_side,
           (e.y1 > p.y1) != (e.y2 > p.y1) AND tail_side * (e.y2 - e.y1) > 0 AS east_of_tail,
           (e.y1 > p.y2) != (e.y2 > p.y2) AND head_side * (e.y2 - e.y1) > 0 AS east_of_head,
           e.y1 = p.y1 AND e.y2 = p.y1 AND (p.x1 - e.x1) * (p.x1 - e.x2) <= 0 AS under_tail,
           e.y1 = p.y2 AND e.y2 = p.y2 AND (p.x2 - e.x1) * (p.x2 - e.x2) <= 0 AS under_head,
           tail_side * head_side < 0
               AND ((p.x2 - p.x1) * (e.y1 - p.y1) - (p.y2 - p.y1) * (e.x1 - p.x1))
                 * ((p.x2 - p.x1) * (e.y2 - p.y1) - (p.y2 - p.y1) * (e.x2 - p.x1)) < 0 AS crosses
    FROM (FROM segments WHERE is_probe) p JOIN (FROM segments WHERE NOT is_probe) e USING (chart, project_id)
), sides AS (
    SELECT n, bool_or(crosses) AS crosses,
           if(bool_or(under_tail), 0, 2 * (count(*) FILTER (east_of_tail) % 2) - 1) AS tail_side,
           if(bool_or(under_head), 0, 2 * (count(*) FILTER (east_of_head) % 2) - 1) AS head_side
    FROM pairs GROUP BY n
)
SELECT id, chart, project_id, NOT crosses AND tail_side + head_side > 0 AS contained,
       (tail_side > 0)::INT + (head_side > 0)::INT AS ends_inside
FROM numbered JOIN sides USING (n)
