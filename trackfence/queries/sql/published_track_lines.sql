-- The published movements, joined into continuous lines.
WITH steps AS (
    SELECT DISTINCT ON (project_id, animal_id, start_date, end_date) *
    FROM published_movements WHERE geom IS NOT NULL ORDER BY row_id
), flagged AS (
    SELECT *, row_number() OVER track AS place, start_date IS DISTINCT FROM lag(end_date) OVER track AS begins
    FROM steps WINDOW track AS (PARTITION BY project_id, animal_id ORDER BY start_date, end_date)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY project_id, animal_id ORDER BY place)::INT AS track_no,
           [v.lon || ' ' || v.lat FOR v IN geom.coords] AS texts
    FROM flagged
)
SELECT project_id, animal_id, track_no, arg_min(start_date, place) AS start_date, arg_max(end_date, place) AS end_date,
       count(*) AS n_movements, sum(distance::DOUBLE) AS distance,
       'LINESTRING (' || arg_min(texts[1], place) || ', ' || string_agg(texts[-1], ', ' ORDER BY place) || ')' AS wkt
FROM numbered GROUP BY project_id, animal_id, track_no
