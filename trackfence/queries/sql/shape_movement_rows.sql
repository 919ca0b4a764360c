-- The source movements in the published layout.
SELECT project_id, animal_id, start_date, end_date, duration::FLOAT AS duration, distance::FLOAT AS distance,
       speed::FLOAT AS speed, NULL::VARCHAR AS duration_t, NULL::VARCHAR AS distance_t, NULL::VARCHAR AS speed_t,
       geom.coords[1].lon AS lon1, geom.coords[1].lat AS lat1, geom.coords[-1].lon AS lon2, geom.coords[-1].lat AS lat2,
       geom.srid AS srid
FROM movements
