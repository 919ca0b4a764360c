-- The tracked movements per animal id.
SELECT animal_id, count(*) AS n_movements FROM movement_ledger GROUP BY ALL
