-- The outcome of loading each handed-over fix.
WITH checked AS (
    SELECT *, CASE WHEN project_id IS NULL OR animal_id IS NULL OR fix_id IS NULL THEN 'bad_key'
                   WHEN fix_date IS NULL THEN 'bad_time'
                   WHEN NOT on_globe THEN 'bad_point'
                   WHEN fix_id IN (FROM location_ledger) THEN 'tracked' END AS refusal
    FROM parsed_transfers t WHERE kind = 'location'
), loaded AS (
    SELECT transfer_id, project_id, animal_id, fix_id, fix_date, lon, lat FROM checked WHERE refusal IS NULL
    QUALIFY transfer_id = min(transfer_id) OVER (PARTITION BY fix_id)
)
SELECT transfer_id, coalesce(refusal, if(loaded.fix_id IS NULL, 'repeat', 'loaded')) AS outcome,
       loaded.* EXCLUDE (transfer_id)
FROM checked LEFT JOIN loaded USING (transfer_id)
