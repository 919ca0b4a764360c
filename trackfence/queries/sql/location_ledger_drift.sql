-- The keys on which the location ledger and its published table disagree.
SELECT fix_id,
       CASE WHEN count(row_id) = 0 THEN 'missing' WHEN count(l.fix_id) = 0 THEN 'untracked'
            ELSE 'repeated' END AS problem,
       count(row_id) AS copies, min(row_id) AS first_row_id
FROM published_locations FULL JOIN location_ledger l USING (fix_id)
GROUP BY fix_id HAVING copies != 1 OR problem = 'untracked'
