-- Each site once, with the score of the busiest county that contains it.
WITH points AS (SELECT DISTINCT * FROM sites)
SELECT points.*, county_fips, quakes_14d, risk_score, drivers
FROM points
LEFT JOIN (SELECT site_id, county_fips FROM $points_by_county) USING (site_id)
LEFT JOIN $county_scores USING (county_fips)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY quakes_14d DESC, county_fips) = 1
