-- The distinct handed-over rows with their times, points and lines converted; null where invalid.
WITH patterns AS (
    SELECT DISTINCT *,
           '(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?'
               AS time_text,
           replace(' *N +N *', 'N', '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') AS vertex
    FROM transfer_rows
), split AS (
    SELECT *, if(
        regexp_full_match(lower(wkt), ' *linestring *\(' || vertex || '(,' || vertex || ')+\) *'),
        [TRY_CAST(regexp_extract_all(pair, '[^ ]+') AS DOUBLE[])
            FOR pair IN string_split(regexp_extract(wkt, '\((.*)\)', 1), ',')],
        NULL
    ) AS pairs
    FROM patterns
)
SELECT transfer_id, kind, project_id, animal_id, fix_id, lon, lat,
       coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) AS on_globe,
       if(regexp_full_match(fix_date, time_text), TRY_CAST(fix_date[:26] AS TIMESTAMP), NULL) AS fix_date,
       if(regexp_full_match(start_date, time_text), TRY_CAST(start_date[:26] AS TIMESTAMP), NULL) AS start_date,
       if(regexp_full_match(end_date, time_text), TRY_CAST(end_date[:26] AS TIMESTAMP), NULL) AS end_date,
       TRY_CAST(duration AS FLOAT) AS duration, TRY_CAST(distance AS FLOAT) AS distance,
       TRY_CAST(speed AS FLOAT) AS speed,
       if(list_bool_and([abs(pair[1]) <= 180 AND abs(pair[2]) <= 90 FOR pair IN pairs]), pairs, NULL) AS vertices
FROM split
