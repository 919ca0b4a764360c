-- The source measures that are more than one percent and one label step away from what the row itself implies.
WITH ends AS (
    SELECT *, radians(geom.coords[1].lat) AS lat1, radians(geom.coords[2].lat) AS lat2,
           radians(geom.coords[2].lon - geom.coords[1].lon) AS turn
    FROM movements
), compared AS (
    SELECT project_id, animal_id, start_date, end_date,
           unnest(['duration', 'distance', 'speed']) AS measure, unnest([duration, distance, speed]) AS stored,
           unnest([
               (epoch_us(end_date) - epoch_us(start_date)) / 3.6e9,
               6371008.8 * atan2(
                   sqrt((cos(lat2) * sin(turn)) ^ 2 + (cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(turn)) ^ 2),
                   sin(lat1) * sin(lat2) + cos(lat1) * cos(lat2) * cos(turn)
               ),
               distance / nullif(duration, 0)
           ]) AS implied
    FROM ends
)
SELECT * FROM compared WHERE abs(stored - implied) > 0.01 * abs(implied) + 0.1
