WITH outlines AS (SELECT county_fips AS id, geom FROM counties),
points AS (SELECT lon, lat FROM sites UNION SELECT lat, lon FROM sites),
places AS (
  SELECT lon AS x, lat AS y, bool_or(on_border) AS on_border,
         min(id) FILTER (odd AND NOT on_border) AS county
  FROM $ray_casts GROUP BY ALL
)
SELECT DISTINCT sites.*,
       CASE WHEN lon + lat IS NULL THEN 'no_coordinates' WHEN given.on_border THEN 'on_border'
            WHEN lon = 0 AND lat = 0 THEN 'zero_coordinates'
            WHEN swapped.county IS NOT NULL THEN 'swapped' ELSE 'outside' END AS reason,
       swapped.county AS swapped_county
FROM sites
LEFT JOIN places AS given ON given.x = lon AND given.y = lat
LEFT JOIN places AS swapped ON swapped.x = lat AND swapped.y = lon
WHERE given.county IS NULL
