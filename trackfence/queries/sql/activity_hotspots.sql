-- The patches of touching busy cells of each project.
WITH RECURSIVE fixes AS MATERIALIZED (
    SELECT project_id, animal_id, {'x': floor(if(lon = 180, -180, lon) * 128)::INT, 'y': floor(lat * 128)::INT} AS cell
    FROM mapped_fixes f
), busy AS MATERIALIZED (
    SELECT project_id, cell
    FROM fixes GROUP BY project_id, cell QUALIFY count(*) > avg(count(*)) OVER (PARTITION BY project_id)
), links AS MATERIALIZED (
    SELECT project_id, a.cell AS reached, b.cell AS neighbour FROM busy a JOIN busy b USING (project_id)
    WHERE abs(a.cell.y - b.cell.y) <= 1 AND abs(a.cell.x - b.cell.x) IN (0, 1, 360 * 128 - 1)
), reachable (project_id, cell, reached) AS (
    SELECT project_id, cell, cell FROM busy
    UNION
    SELECT project_id, cell, neighbour FROM reachable JOIN links USING (project_id, reached)
)
SELECT project_id, smallest.x AS cell_x, smallest.y AS cell_y,
       count(DISTINCT cell) AS n_cells, count(*) AS n_fixes, count(DISTINCT animal_id) AS n_animals
FROM (SELECT project_id, cell, min(reached) AS smallest FROM reachable GROUP BY ALL) JOIN fixes USING (project_id, cell)
GROUP BY ALL
