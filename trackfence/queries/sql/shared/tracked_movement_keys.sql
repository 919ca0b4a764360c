-- The keys of the movement ledger, each once.
SELECT DISTINCT * FROM movement_ledger
