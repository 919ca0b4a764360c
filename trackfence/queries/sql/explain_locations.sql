-- Why each source fix is or isn't on the map, and what the next sync will do about it.
SELECT fix_id, l.project_id, l.animal_id, fix_id IN (FROM location_ledger) AS tracked,
       CASE WHEN status IS NOT NULL THEN 'hidden'
            WHEN NOT contained THEN 'outside'
            WHEN fence = 'area' AND geom IS NULL THEN 'no_point'
            WHEN l.project_id NOT IN (FROM opted_projects) THEN 'not_opted_in' END AS obstacle,
       CASE WHEN a.fix_id IS NOT NULL THEN 'add' WHEN r.fix_id IS NOT NULL THEN 'retract' ELSE 'leave' END AS next_sync
FROM tested_locations l
LEFT JOIN locations_to_add a USING (fix_id)
LEFT JOIN locations_to_remove r USING (fix_id)
