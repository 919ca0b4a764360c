-- The published movements as they must come back from a GeoJSON export.
SELECT row_id, project_id, animal_id, start_date, end_date, duration_t, distance_t, speed_t,
       geom.coords[1].lon AS lon1, geom.coords[1].lat AS lat1, geom.coords[-1].lon AS lon2, geom.coords[-1].lat AS lat2,
       to_json({
           'type': 'Feature',
           'id': row_id,
           'geometry': if(geom IS NULL, NULL,
               {'type': 'LineString', 'coordinates': [[v.lon, v.lat] FOR v IN geom.coords]}),
           'properties': struct_pack(
               project_id, animal_id,
               start_date := strftime(start_date, '%Y-%m-%dT%H:%M:%S.%f'),
               end_date := strftime(end_date, '%Y-%m-%dT%H:%M:%S.%f'),
               duration_t, distance_t, speed_t
           )
       })::VARCHAR AS feature
FROM published_movements
