-- How often straight and great-circle edges agree on containment.
WITH shapes AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT 'movement' AS kind, project_id, geom.coords[1] AS tail, geom.coords[2] AS head FROM movements
        UNION ALL
        SELECT 'location', project_id, {'lon': geom.lon, 'lat': geom.lat} AS spot, spot
        FROM locations WHERE geom IS NOT NULL
    )
), probes AS (
    SELECT *, unnest(['sphere', 'plane']) AS chart FROM shapes
), judged AS (
    SELECT id, bool_or(contained AND chart = 'sphere') AS spherical, bool_or(contained AND chart = 'plane') AS planar
    FROM verdicts v GROUP BY id
)
SELECT kind, project_id,
       count(*) FILTER (spherical AND planar) AS n_both, count(*) FILTER (spherical AND NOT planar) AS n_spherical_only,
       count(*) FILTER (planar AND NOT spherical) AS n_planar_only,
       count(*) FILTER (NOT (spherical OR planar)) AS n_neither
FROM shapes JOIN judged USING (id) GROUP BY ALL
