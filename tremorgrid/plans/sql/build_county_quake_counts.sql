SELECT * EXCLUDE (risk_score, drivers) FROM $county_scores
