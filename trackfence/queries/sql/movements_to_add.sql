-- The movements that the next sync will try to publish.
SELECT project_id, animal_id, start_date, end_date, duration, distance, speed,
       'LINESTRING (' || array_to_string([v.lon || ' ' || v.lat FOR v IN geom.coords], ', ') || ')' AS wkt
FROM showable_movements m ANTI JOIN movement_ledger USING (project_id, animal_id, start_date, end_date)
