-- The lines of the handed-over movements.
SELECT transfer_id, len(vertices)::INT AS n_vertices,
       vertices[1][1] AS lon1, vertices[1][2] AS lat1, vertices[-1][1] AS lon2, vertices[-1][2] AS lat2,
       if(vertices IS NULL, NULL, 4326) AS srid
FROM parsed_transfers t WHERE kind = 'movement'
