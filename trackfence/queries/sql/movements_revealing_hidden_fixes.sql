-- The ends of published lines at which all fixes are hidden.
SELECT row_id, line_end, min(fix_id) AS fix_id, arg_min(status, fix_id) AS status
FROM (
    SELECT row_id, project_id, animal_id, unnest(['start', 'end']) AS line_end,
           unnest([start_date, end_date]) AS fix_date
    FROM published_movements WHERE geom IS NOT NULL
) JOIN locations l USING (project_id, animal_id, fix_date)
GROUP BY row_id, line_end HAVING count(l.status) = count(*)
