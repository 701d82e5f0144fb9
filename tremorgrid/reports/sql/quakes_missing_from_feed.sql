SELECT quake_id, time_utc, count(*) AS covering_polls, max(fetched_at) AS last_checked_at
FROM quakes
ANTI JOIN $feed_features USING (quake_id)
JOIN $polls USING (source_name)
WHERE outcome = 'ok' AND time_utc BETWEEN start_time AND end_time
GROUP BY ALL
