-- The published fixes as they must come back from a GeoJSON export.
SELECT row_id, project_id, animal_id, fix_id, fix_date, geom.lon AS lon, geom.lat AS lat,
       to_json({
           'type': 'Feature',
           'id': row_id,
           'geometry': if(geom IS NULL, NULL, {'type': 'Point', 'coordinates': [geom.lon, geom.lat]}),
           'properties': struct_pack(project_id, animal_id, fix_id,
               fix_date := strftime(fix_date, '%Y-%m-%dT%H:%M:%S.%f'))
       })::VARCHAR AS feature
FROM published_locations
