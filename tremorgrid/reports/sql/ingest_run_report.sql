WITH items AS (
  SELECT poll_id, feature_no, reason,
         reason IS NULL AND quake_id NOT IN (SELECT quake_id FROM quakes) AND row_number() OVER (
           PARTITION BY quake_id, reason ORDER BY fetched_at, poll_id) = 1 AS is_first
  FROM $feed_features
)
SELECT poll_id, outcome, count(feature_no) AS fetched, count(reason) AS skipped,
       fetched - skipped AS upserted, count(*) FILTER (is_first) AS inserted
FROM $polls LEFT JOIN items USING (poll_id)
GROUP BY poll_id, outcome
