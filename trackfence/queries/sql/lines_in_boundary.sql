-- Every movement, tested against its project's boundary.
SELECT project_id, animal_id, start_date, end_date, contained, ends_inside FROM tested_movements m
