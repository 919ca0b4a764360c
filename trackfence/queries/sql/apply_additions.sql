-- What the publishing half of a sync does to each kind of row.
SELECT 'location' AS kind, 0::BIGINT AS quarantined, count(*) AS added,
       count(*) + (SELECT count(*) FROM location_ledger) AS ledger_rows,
       count(*) + (SELECT count(*) FROM published_locations) AS published_rows
FROM locations_to_add a
UNION ALL
SELECT 'movement', count(*) - count(duration + speed), count(duration + speed),
       count(duration + speed) + (SELECT count(*) FROM movement_ledger),
       count(duration + speed) + (SELECT count(*) FROM published_movements)
FROM movements_to_add a
