WITH counts AS (FROM $daily_counts)
SELECT * EXCLUDE (drivers) FROM $scored
