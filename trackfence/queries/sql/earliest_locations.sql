-- The ten earliest published fixes.
SELECT row_number() OVER (ORDER BY fix_date, fix_id, row_id)::INT AS place, fix_date, fix_id,
       if(geom IS NULL, NULL, to_json({'type': 'Point', 'coordinates': [geom.lon, geom.lat]})::VARCHAR) AS geojson
FROM published_locations QUALIFY place <= 10
