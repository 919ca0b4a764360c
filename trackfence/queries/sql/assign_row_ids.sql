-- New row ids for the untracked fixes.
SELECT fix_id, (SELECT coalesce(max(row_id), 0) FROM published_locations)
                   + row_number() OVER (ORDER BY project_id, animal_id, fix_date, fix_id) AS row_id
FROM locations ANTI JOIN location_ledger USING (fix_id)
