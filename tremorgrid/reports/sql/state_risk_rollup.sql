WITH members AS (
  SELECT unnest([state_fips, 'ALL']) AS state_fips, county_fips, quakes_14d, risk_score
  FROM $county_scores
),
different AS (
  SELECT state_fips, count(DISTINCT quake_id) AS distinct_quakes
  FROM members LEFT JOIN $counted_quakes USING (county_fips)
  GROUP BY ALL
)
SELECT state_fips, count(*) AS county_count, count(*) FILTER (quakes_14d > 0) AS active_counties,
       distinct_quakes, max(risk_score) AS max_score, avg(risk_score) AS mean_score,
       first(county_fips ORDER BY quakes_14d DESC, county_fips) AS top_county_fips
FROM members JOIN different USING (state_fips)
GROUP BY ALL
