-- The sort of boundary that each project with a boundary row has.
SELECT project_id, if(area IS NULL, 'null_area', 'area') AS fence FROM boundaries
