-- The published fixes after their corrections.
SELECT row_id, fix_id, coalesce(c.lon, geom.lon) AS lon, coalesce(c.lat, geom.lat) AS lat, correction_id
FROM published_locations LEFT JOIN (
    SELECT DISTINCT ON (row_id) * FROM corrections
    WHERE kind = 'location' AND abs(lon) <= 180 AND abs(lat) <= 90 ORDER BY correction_id DESC
) c USING (row_id)
