-- One point per postal prefix: the mean of its distinct in-range points.
WITH pts AS (
  SELECT DISTINCT * FROM geolocation
),
zc AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng,
         COUNT(*) AS points
  FROM pts
  WHERE geolocation_zip_code_prefix IS NOT NULL
    AND geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30
  GROUP BY 1
)
SELECT * FROM zc
