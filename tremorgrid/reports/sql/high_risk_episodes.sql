WITH days AS (
  SELECT *, count(*) FILTER (quakes_14d < 6)
              OVER (PARTITION BY county_fips ORDER BY score_date) AS low_days_so_far
  FROM $daily_counts
)
SELECT county_fips, min(score_date) AS start_date, max(score_date) AS end_date,
       count(*)::INT AS day_count, max(quakes_14d) AS peak_count,
       first(score_date ORDER BY quakes_14d DESC, score_date) AS peak_date,
       end_date = DATE '2024-01-30' AS ongoing
FROM days
WHERE quakes_14d >= 6
GROUP BY county_fips, low_days_so_far
