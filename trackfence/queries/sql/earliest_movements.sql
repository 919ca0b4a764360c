-- The ten earliest published movements.
SELECT row_number() OVER (ORDER BY start_date, project_id, animal_id, end_date, row_id)::INT AS place, row_id,
       start_date,
       if(geom IS NULL, NULL,
           to_json({'type': 'LineString', 'coordinates': [[v.lon, v.lat] FOR v IN geom.coords]})::VARCHAR) AS geojson
FROM published_movements QUALIFY place <= 10
