-- The published movements after their corrections.
SELECT row_id, coalesce(c.speed::FLOAT, p.speed) AS speed, speed_t, correction_id
FROM published_movements p LEFT JOIN (
    SELECT DISTINCT ON (row_id) * FROM corrections
    WHERE kind = 'movement' AND isfinite(TRY_CAST(speed AS FLOAT)) ORDER BY correction_id DESC
) c USING (row_id)
