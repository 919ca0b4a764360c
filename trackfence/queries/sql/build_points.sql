-- The points of the handed-over fixes.
SELECT transfer_id, if(on_globe, lon, NULL) AS lon, if(on_globe, lat, NULL) AS lat, if(on_globe, 4326, NULL) AS srid
FROM parsed_transfers t WHERE kind = 'location'
