-- Each animal's published rows and keys after one undisturbed sync.
SELECT kind, project_id, animal_id, count(*) AS published_rows, count(DISTINCT key) AS published_keys,
       count(DISTINCT key) FILTER (tracked) AS tracked_keys
FROM synced_rows s GROUP BY ALL
