-- Each animal's fixes that arrived after a newer one.
SELECT project_id, animal_id, count(*) AS n_fixes, count(*) FILTER (hours > 0) AS n_late,
       count(*) FILTER (hours > 0 AND fix_id NOT IN (FROM location_ledger)) AS n_late_untracked,
       max(hours) FILTER (hours > 0) AS max_late_hours
FROM (
    SELECT *, (max(epoch_us(fix_date))
               OVER (PARTITION BY project_id, animal_id ORDER BY fix_id) - epoch_us(fix_date)) / 3.6e9 AS hours
    FROM locations
)
GROUP BY project_id, animal_id
