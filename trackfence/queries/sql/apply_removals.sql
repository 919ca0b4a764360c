-- The published rows that the retraction half of a sync deletes.
SELECT 'location' AS kind, row_id, project_id, animal_id
FROM published_locations SEMI JOIN locations_to_remove r USING (fix_id)
UNION ALL
SELECT 'movement', row_id, project_id, animal_id
FROM published_movements SEMI JOIN movements_to_remove r USING (project_id, animal_id, start_date, end_date)
