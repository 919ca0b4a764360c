-- The values in which a published movement differs from its source row.
SELECT row_id, project_id, animal_id, start_date, end_date, field
FROM (
    SELECT p.*, unnest(['duration', 'distance', 'speed', 'geom']) AS field,
           unnest([
               p.duration IS DISTINCT FROM s.duration::FLOAT, p.distance IS DISTINCT FROM s.distance::FLOAT,
               p.speed IS DISTINCT FROM s.speed::FLOAT, p.geom IS DISTINCT FROM s.geom
           ]) AS differs
    FROM published_movements p JOIN movements s USING (project_id, animal_id, start_date, end_date)
)
WHERE differs
