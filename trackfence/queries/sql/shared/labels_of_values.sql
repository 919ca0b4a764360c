-- The display label of every measure, by way of its text with six significant digits.
WITH measures AS (
    SELECT unnest([duration, distance, speed]) AS value FROM published_movements
    UNION
    SELECT unnest([duration, distance, speed])::FLOAT FROM movements
)
SELECT value, round(printf('%.5e', value::DOUBLE)::DECIMAL(38, 10), 1)::VARCHAR AS label FROM measures
