SELECT poll_id, feature_no, quake_id, reason FROM $feed_features WHERE reason IS NOT NULL
