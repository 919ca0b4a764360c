-- The groups that chains of encounters form.
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT {'project': project_a, 'animal': animal_a} AS a, {'project': project_b, 'animal': animal_b} AS b
    FROM animal_encounters e
), links AS (
    SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs
), reachable (origin, reached) AS (
    SELECT DISTINCT {'project': project_id, 'animal': animal_id} AS origin, origin FROM locations
    UNION
    SELECT origin, b FROM reachable JOIN links ON a = reached
)
SELECT origin.project AS project_id, origin.animal AS animal_id,
       min(reached).project AS group_project_id, min(reached).animal AS group_animal_id,
       count(*) AS group_size, (SELECT count(*) FROM links WHERE a = origin) AS n_contacts
FROM reachable GROUP BY origin
