-- Each opted-in project's outside fixes by status.
SELECT project_id, status, count(*) AS n_outside
FROM tested_locations l WHERE project_id IN (SELECT project_id FROM opted_projects) AND NOT contained GROUP BY ALL
