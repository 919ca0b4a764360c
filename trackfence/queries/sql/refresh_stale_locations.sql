-- The published fixes that differ from a source fix that may be shown.
SELECT row_id, fix_id, s.project_id, s.animal_id, s.fix_date, s.geom.lon AS lon, s.geom.lat AS lat,
       s.geom IS DISTINCT FROM p.geom AS moved
FROM published_locations p JOIN tested_locations s USING (fix_id)
WHERE status IS NULL AND (fence != 'area' OR contained)
  AND (moved OR s.project_id != p.project_id OR s.animal_id != p.animal_id OR s.fix_date != p.fix_date)
