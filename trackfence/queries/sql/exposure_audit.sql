-- The published rows that should not be on the map.
WITH shown AS MATERIALIZED (
    SELECT 'location' AS kind, row_id, p.project_id, s.fix_id IS NULL AS deleted, s.status IS NOT NULL AS hidden,
           l.fix_id IS NOT NULL AS tracked, if(p.geom IS NULL, NULL, {'lon': p.geom.lon, 'lat': p.geom.lat}) AS tail,
           tail AS head
    FROM published_locations p LEFT JOIN locations s USING (fix_id) LEFT JOIN location_ledger l USING (fix_id)
    UNION ALL
    SELECT 'movement', row_id, project_id, s.end_date IS NULL, false, l.end_date IS NOT NULL, p.geom.coords[1],
           p.geom.coords[2]
    FROM published_movements p
    LEFT JOIN movements s USING (project_id, animal_id, start_date, end_date)
    LEFT JOIN tracked_movement_keys l USING (project_id, animal_id, start_date, end_date)
), probes AS (
    SELECT kind || row_id AS id, 'sphere' AS chart, project_id, tail, head FROM shown
)
SELECT kind, row_id, shown.project_id,
       CASE WHEN shown.project_id NOT IN (FROM opted_projects) THEN 'not_opted_in' WHEN deleted THEN 'deleted'
            WHEN hidden THEN 'hidden' WHEN NOT contained THEN 'outside' END AS reason,
       tracked
FROM shown LEFT JOIN verdicts v ON v.id = kind || row_id
WHERE shown.project_id NOT IN (FROM opted_projects) OR deleted OR hidden OR NOT contained
