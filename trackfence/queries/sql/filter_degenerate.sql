-- The movements that cover any distance.
SELECT project_id, animal_id, start_date, end_date, distance FROM movements WHERE distance > 0
