-- Each opted-in project's total, degenerate and outside movements.
SELECT project_id, (SELECT count(*) FROM movement_ledger) AS ledger_total, count(animal_id) AS in_project,
       count(*) FILTER (distance <= 0) AS degenerate, count(*) FILTER (distance > 0 AND NOT contained) AS outside
FROM (SELECT DISTINCT project_id FROM opted_projects) LEFT JOIN tested_movements m USING (project_id)
GROUP BY project_id
