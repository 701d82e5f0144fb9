-- Every county's count and largest magnitude in each of the nine fortnights of history.
WITH dated AS (
  SELECT *, floor((epoch(time_utc) - epoch(DATE '2023-09-26')) / (14 * 86400)) AS period
  FROM $silver WHERE mag >= 2.5
)
SELECT county_fips, period, count(quake_id) AS quakes_14d, max(mag) AS max_mag
FROM (SELECT county_fips, unnest(range(9)) AS period FROM counties)
LEFT JOIN dated USING (county_fips, period)
GROUP BY ALL
