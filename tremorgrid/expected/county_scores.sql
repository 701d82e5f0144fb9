-- Every county with its centroid, count, score and explanation at the snapshot time.
WITH outlines AS (SELECT county_fips AS id, geom FROM counties),
counts AS (
  SELECT county_fips, county_name, state_fips, centroid_lat, centroid_lon,
         count(quake_id) AS quakes_14d
  FROM counties
  JOIN $centroids ON id = county_fips
  LEFT JOIN $counted_quakes USING (county_fips)
  GROUP BY ALL
)
FROM $scored
