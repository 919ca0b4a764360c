-- The tracked fixes that the next sync will retract.
SELECT fix_id,
       CASE WHEN fence IS NULL THEN 'deleted' WHEN status IS NOT NULL THEN 'hidden'
            WHEN NOT contained THEN 'outside' END AS reason
FROM location_ledger LEFT JOIN tested_locations l USING (fix_id)
WHERE reason IS NOT NULL
