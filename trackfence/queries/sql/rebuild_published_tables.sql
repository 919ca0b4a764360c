-- What each project gains and loses when everything is published anew.
WITH before AS (
    SELECT 'location' AS kind, project_id, fix_id::VARCHAR AS key, count(*) AS copies
    FROM published_locations GROUP BY ALL
    UNION ALL
    SELECT 'movement', project_id, to_json((animal_id, start_date, end_date))::VARCHAR, count(*)
    FROM published_movements GROUP BY ALL
), after AS (
    SELECT 'location' AS kind, project_id, fix_id::VARCHAR AS key, true AS shown FROM showable_locations l
    UNION ALL
    SELECT 'movement', project_id, to_json((animal_id, start_date, end_date))::VARCHAR, true
    FROM showable_movements m WHERE complete
)
SELECT kind, project_id, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(shown) AS rows_after,
       count(*) - count(shown) AS keys_lost, count(*) - count(copies) AS keys_gained
FROM before FULL JOIN after USING (kind, project_id, key) GROUP BY ALL
