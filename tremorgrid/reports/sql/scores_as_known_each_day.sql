WITH points AS (
  FROM (SELECT *, DATE '2024-01-30' + unnest(range(8))::INT AS run_date FROM $versions)
  WHERE received_at IS NULL OR epoch_us(received_at) <= epoch_us(run_date)
  QUALIFY seq = max(seq) OVER (PARTITION BY quake_id, run_date)
      AND mag >= 2.5 AND epoch_us(time_utc) >= epoch_us(run_date - 14)
),
counts AS (SELECT run_date, county_fips, count(*) AS quakes_14d FROM $points_by_county GROUP BY ALL)
SELECT * EXCLUDE (drivers) FROM $scored
