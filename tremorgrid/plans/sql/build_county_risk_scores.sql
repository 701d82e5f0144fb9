SELECT * FROM $county_scores
