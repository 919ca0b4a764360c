-- Every edge of the present boundaries, as the unit vectors of its ends and the normal of their plane.
SELECT project_id, a, b, array_cross_product(a, b) AS normal
FROM (
    SELECT project_id,
           [cos(radians(vertex.lat)) * cos(radians(vertex.lon)), cos(radians(vertex.lat)) * sin(radians(vertex.lon)),
            sin(radians(vertex.lat))]::DOUBLE[3] AS a,
           lead(a) OVER (PARTITION BY project_id, ring_no ORDER BY vertex_no) AS b
    FROM area_vertices v WHERE chart = 'sphere'
)
WHERE a != b
