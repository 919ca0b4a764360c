-- The published fixes per web map tile.
SELECT zoom::INT AS zoom,
       least(greatest(floor((lon + 180) / 360 * 2 ^ zoom), 0), 2 ^ zoom - 1)::INT AS tile_x,
       least(greatest(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ^ zoom), 0), 2 ^ zoom - 1)::INT AS tile_y,
       count(*) AS n_fixes, count(DISTINCT (project_id, animal_id)) AS n_animals, max(fix_date) AS last_fix_date
FROM (SELECT *, unnest(range(15)) AS zoom FROM mapped_fixes f) GROUP BY ALL
