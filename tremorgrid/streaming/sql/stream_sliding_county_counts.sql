WITH points AS (FROM $reports WHERE mag >= 2.5),
windows AS (
  SELECT *, (time_utc AT TIME ZONE 'UTC')::DATE - unnest(range(14))::INT AS first_day
  FROM $points_by_county
)
SELECT county_fips, first_day::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
       (first_day + 14)::TIMESTAMP AT TIME ZONE 'UTC' AS window_end,
       count(DISTINCT quake_id) AS quake_count, max(mag) AS max_mag
FROM windows
GROUP BY ALL
