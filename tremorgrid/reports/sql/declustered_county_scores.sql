WITH candidates AS (
  SELECT *, 168 * 3600000000 AS max_age_us
  FROM quakes ANTI JOIN (FROM $duplicate_groups WHERE quake_id <> preferred_id) USING (quake_id)
  WHERE mag >= 2.5
),
main_shocks AS (
  SELECT later.quake_id FROM $close_events
  GROUP BY ALL HAVING NOT bool_or(earlier.t < later.t AND earlier.mag >= later.mag)
),
tallies AS (
  SELECT county_fips, count(quake_id) AS quakes_14d,
         count(*) FILTER (quake_id IN (SELECT quake_id FROM candidates)) AS distinct_quakes,
         count(*) FILTER (quake_id IN (FROM main_shocks)) AS main_shocks
  FROM counties LEFT JOIN $counted_quakes USING (county_fips)
  GROUP BY county_fips
),
counts AS (SELECT DISTINCT unnest([quakes_14d, main_shocks]) AS quakes_14d FROM tallies),
bands AS (FROM $scored)
SELECT tallies.*, plain.risk_score, main.risk_score AS main_shock_score
FROM tallies
JOIN bands AS plain USING (quakes_14d)
JOIN bands AS main ON main.quakes_14d = main_shocks
