WITH aged AS (
  SELECT *, DATE '2024-01-30' - (time_utc AT TIME ZONE 'UTC')::DATE AS age
  FROM $silver WHERE mag >= 2.5
)
SELECT county_fips,
       count(*) FILTER (age <= 1) AS quakes_1d,
       count(*) FILTER (age <= 7) AS quakes_7d,
       count(*) FILTER (age <= 14) AS quakes_14d,
       count(*) FILTER (age <= 30) AS quakes_30d,
       count(*) FILTER (age <= 90) AS quakes_90d,
       count(DISTINCT age) FILTER (age <= 30) AS active_days_30d,
       max(mag) FILTER (age <= 30) AS max_mag_30d,
       median(depth_km) FILTER (age <= 30) AS median_depth_30d,
       max(time_utc) AS last_quake_at
FROM counties LEFT JOIN aged USING (county_fips)
GROUP BY county_fips
