-- The length of the lines, and of their stretches inside. A line changes sides at each edge that it crosses.
WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS id, project_id, animal_id, start_date, tail,
           [cos(radians(tail.lat)) * cos(radians(tail.lon)), cos(radians(tail.lat)) * sin(radians(tail.lon)),
            sin(radians(tail.lat))]::DOUBLE[3] AS p,
           [cos(radians(head.lat)) * cos(radians(head.lon)), cos(radians(head.lat)) * sin(radians(head.lon)),
            sin(radians(head.lat))]::DOUBLE[3] AS q,
           2 * asin(least(1, array_distance(p, q) / 2)) AS angle
    FROM (SELECT *, geom.coords[1] AS tail, geom.coords[2] AS head FROM movements WHERE geom IS NOT NULL)
), probes AS (
    SELECT id, 'sphere' AS chart, project_id, tail, tail AS head FROM lines
), offsets AS (
    SELECT id, angle, array_inner_product(normal, p) AS from_p, array_inner_product(normal, q) AS from_q
    FROM lines JOIN arcs e USING (project_id)
    WHERE from_p * from_q < 0 AND from_p * array_inner_product(array_cross_product(p, q), b) > 0
      AND from_q * array_inner_product(array_cross_product(p, q), a) > 0
), cuts AS (
    SELECT id, atan2(abs(from_p) * sin(angle), abs(from_q) + abs(from_p) * cos(angle)) AS cut FROM offsets
    UNION ALL
    SELECT id, angle FROM lines
), pieces AS (
    SELECT id, cut - lag(cut, 1, 0) OVER along AS length, row_number() OVER along % 2 = 1 AS on_tail_side
    FROM cuts WINDOW along AS (PARTITION BY id ORDER BY cut)
)
SELECT l.project_id, animal_id, date_trunc('month', start_date)::DATE AS month_start, count(DISTINCT id) AS n_movements,
       6371008.8 * sum(length) AS total_m, 6371008.8 * sum(if(on_tail_side = contained, length, 0)) AS inside_m
FROM lines l JOIN verdicts v USING (id) JOIN pieces USING (id) GROUP BY ALL
