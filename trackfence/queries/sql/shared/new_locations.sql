-- The fixes that a sync appends, as published rows.
SELECT (SELECT coalesce(max(row_id), 0) FROM published_locations)
           + row_number() OVER (ORDER BY project_id, animal_id, fix_date, fix_id) AS row_id,
       project_id, animal_id, fix_date, fix_id, geom
FROM showable_locations l ANTI JOIN location_ledger USING (fix_id)
