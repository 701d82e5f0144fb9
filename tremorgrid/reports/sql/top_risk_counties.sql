SELECT (row_number() OVER (ORDER BY quakes_14d DESC, county_fips))::INT AS rank_no, *
FROM $county_scores
QUALIFY rank_no <= 25
