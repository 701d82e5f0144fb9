WITH histogram AS (
  SELECT county_fips, floor(mag * 10 + 0.5) AS tenth, count(*) AS quakes
  FROM $silver WHERE mag IS NOT NULL
  GROUP BY ALL
)
SELECT county_fips, sum(quakes)::BIGINT AS quake_count,
       (first(tenth ORDER BY quakes DESC, tenth) + 2) / 10 AS complete_from,
       complete_from > 2.5 AS undercounts
FROM histogram
GROUP BY county_fips
HAVING quake_count >= 50
