WITH outlines AS (SELECT county_fips AS id, geom FROM counties),
points AS (FROM quakes)
SELECT quake_id, lon, lat, (count(DISTINCT id) FILTER (odd AND NOT on_border))::INT AS county_count,
       CASE WHEN county_count > 1 THEN 'overlap'
            WHEN abs(lon) > 180 OR abs(lat) > 90 THEN 'out_of_range'
            WHEN bool_or(on_border) THEN 'on_border' ELSE 'outside' END AS reason
FROM quakes LEFT JOIN $ray_casts USING (lon, lat)
GROUP BY quake_id, lon, lat
HAVING county_count <> 1
