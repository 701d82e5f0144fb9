-- The isotonic fit at a count is the largest, over ranges starting at or below it, of the
-- smallest mean over those ranges' ends at or above it.
WITH periods AS (FROM $period_counts),
outcomes AS (
  SELECT a.quakes_14d, count(*) AS example_count,
         count(*) FILTER (b.quakes_14d > 0) AS positive_count
  FROM periods AS a JOIN periods AS b ON a.county_fips = b.county_fips AND a.period + 1 = b.period
  GROUP BY ALL
),
means AS (
  SELECT low.quakes_14d AS low, high.quakes_14d,
         sum(high.positive_count) OVER so_far / sum(high.example_count) OVER so_far AS mean
  FROM outcomes AS low JOIN outcomes AS high ON low.quakes_14d <= high.quakes_14d
  WINDOW so_far AS (PARTITION BY low.quakes_14d ORDER BY high.quakes_14d)
),
smallest AS (
  SELECT quakes_14d, min(mean) OVER (PARTITION BY low ORDER BY quakes_14d DESC) AS mean FROM means
)
SELECT outcomes.*, max(mean) AS probability
FROM outcomes JOIN smallest USING (quakes_14d)
GROUP BY ALL
