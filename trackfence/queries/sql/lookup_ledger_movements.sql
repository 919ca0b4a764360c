-- Each tracked key with its source movement.
SELECT project_id, animal_id, start_date, end_date, duration, distance, speed, s.end_date IS NOT NULL AS in_source
FROM movement_ledger LEFT JOIN movements s USING (project_id, animal_id, start_date, end_date)
