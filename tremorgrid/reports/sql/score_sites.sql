SELECT site_id, county_fips, quakes_14d, risk_score, drivers FROM $site_scores
