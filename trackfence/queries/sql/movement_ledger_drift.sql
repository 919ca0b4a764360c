-- The keys on which the movement ledger and its published table disagree.
SELECT project_id, animal_id, start_date, end_date,
       CASE WHEN count(row_id) = 0 THEN 'missing' WHEN count(l.end_date) = 0 THEN 'untracked'
            ELSE 'repeated' END AS problem,
       count(row_id) AS copies, min(row_id) AS first_row_id
FROM published_movements FULL JOIN tracked_movement_keys l USING (project_id, animal_id, start_date, end_date)
GROUP BY project_id, animal_id, start_date, end_date HAVING copies != 1 OR problem = 'untracked'
