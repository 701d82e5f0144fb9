SELECT county_fips, count(*) AS quake_count, avg(mag) AS mean_mag,
       1 / (ln(10) * (mean_mag - 2.5)) AS b_value, b_value / sqrt(quake_count) AS b_error,
       quake_count * (365.25 / 126) * pow(10, -2.5 * b_value) AS yearly_rate_m5
FROM $silver
WHERE mag >= 2.5
  AND time_utc >= TIMESTAMPTZ '2023-09-26 00:00:00+00'
  AND time_utc < TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY county_fips
HAVING count(*) >= 10 AND max(mag) > 2.5
