-- Spellings of each city that differ only in case, accents or spacing.
WITH r AS (
  SELECT geolocation_state, geolocation_city AS raw,
         trim(regexp_replace(lower(strip_accents(geolocation_city)), '\s+', ' ', 'g')) AS city_key
  FROM geolocation WHERE geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
),
s AS (SELECT geolocation_state, city_key, raw, COUNT(*) AS n FROM r GROUP BY 1, 2, 3)
SELECT geolocation_state, city_key, COUNT(*) AS variants, SUM(n) AS rows,
       arg_min(raw, (-n, raw)) AS top_spelling
FROM s GROUP BY 1, 2
