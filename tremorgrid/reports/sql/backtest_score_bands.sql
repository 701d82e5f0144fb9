WITH counts AS (FROM $period_counts),
periods AS (FROM $scored)
SELECT a.risk_score, b.risk_score AS next_score, count(*) AS case_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.risk_score) AS share,
       count(*) FILTER (b.max_mag >= 4.5) AS strong_cases
FROM periods AS a JOIN periods AS b ON a.county_fips = b.county_fips AND a.period + 1 = b.period
GROUP BY a.risk_score, b.risk_score
