-- The published fixes within 500 metres of a border, measured against every edge.
WITH points AS (
    SELECT row_id, project_id, fix_id,
           [cos(radians(geom.lat)) * cos(radians(geom.lon)), cos(radians(geom.lat)) * sin(radians(geom.lon)),
            sin(radians(geom.lat))]::DOUBLE[3] AS p
    FROM published_locations WHERE geom IS NOT NULL
)
SELECT row_id, project_id, fix_id, 6371008.8 * min(if(
           array_inner_product(array_cross_product(normal, a), p) > 0
               AND array_inner_product(array_cross_product(b, normal), p) > 0,
           asin(least(1, abs(array_cosine_similarity(normal, p)))),
           2 * asin(least(2, array_distance(p, a), array_distance(p, b)) / 2)
       )) AS distance_m
FROM points JOIN arcs e USING (project_id)
GROUP BY row_id, project_id, fix_id HAVING distance_m <= 500
