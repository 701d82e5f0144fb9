WITH periods AS (
  SELECT county_fips, max(quakes_14d) FILTER (period = 8) AS recent_count,
         list(quakes_14d) FILTER (period < 8) AS earlier
  FROM $period_counts GROUP BY county_fips
)
SELECT county_fips, recent_count, list_avg(earlier) AS baseline_mean,
       list_stddev_samp(earlier) AS baseline_sd,
       (recent_count - baseline_mean) / nullif(baseline_sd, 0) AS z_score,
       recent_count > list_max(earlier) AS is_record
FROM periods
