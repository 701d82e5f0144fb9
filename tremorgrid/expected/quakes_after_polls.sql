-- The stored events with each id's last usable feature inserted or replacing it.
WITH latest AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY quake_id) AS first_at
  FROM $feed_features
  WHERE reason IS NULL
  QUALIFY row_number() OVER (
    PARTITION BY quake_id ORDER BY fetched_at DESC, poll_id DESC, feature_no DESC) = 1
)
SELECT quake_id, time_utc, mag, place, lon, lat, depth_km, raw::VARCHAR AS raw,
       coalesce(ingested_at, first_at) AS ingested_at, fetched_at AS updated_at
FROM latest LEFT JOIN (SELECT quake_id, ingested_at FROM quakes) USING (quake_id)
UNION ALL BY NAME
SELECT * EXCLUDE (source_name) FROM quakes ANTI JOIN latest USING (quake_id)
