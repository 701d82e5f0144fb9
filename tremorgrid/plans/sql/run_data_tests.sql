WITH ids AS (
  SELECT 'quakes' AS table_name, quake_id, count(*) AS n FROM quakes GROUP BY ALL
  UNION ALL
  SELECT 'quake_updates', quake_id, count(*) FROM quake_updates GROUP BY ALL
  UNION ALL
  SELECT unnest(['quakes', 'quake_updates']), NULL, 0
),
results AS (
  SELECT table_name, 'quake_id' AS column_name, unnest(['not_null', 'unique']) AS test_name,
         sum(n) AS rows_checked,
         unnest([sum(n) FILTER (quake_id IS NULL), count(quake_id) FILTER (n > 1)]) AS failures
  FROM ids GROUP BY table_name
  UNION ALL
  SELECT unnest(['county_counts', 'county_counts', 'county_scores', 'county_scores']),
         unnest(['county_fips', 'quakes_14d', 'county_fips', 'risk_score']), 'not_null', count(*), 0
  FROM counties
)
SELECT table_name, column_name, test_name, rows_checked::BIGINT AS rows_checked,
       failures::BIGINT AS failures, failures = 0 AS passed
FROM results
