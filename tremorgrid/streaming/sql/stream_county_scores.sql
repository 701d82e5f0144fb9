WITH points AS (
  FROM $versions
  QUALIFY seq = max(seq) OVER (PARTITION BY quake_id)
      AND mag >= 2.5 AND time_utc >= TIMESTAMPTZ '2024-01-23 00:00:00+00'
),
counts AS (
  SELECT county_fips, count(quake_id) AS quakes_14d
  FROM counties LEFT JOIN $points_by_county USING (county_fips)
  GROUP BY ALL
)
SELECT * FROM $scored
