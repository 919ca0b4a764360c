-- Each opted-in project's total and hidden fixes.
SELECT project_id, (SELECT count(*) FROM location_ledger) AS ledger_total, count(fix_id) AS in_project,
       count(status) AS hidden
FROM (SELECT DISTINCT project_id FROM opted_projects) LEFT JOIN locations USING (project_id)
GROUP BY project_id
