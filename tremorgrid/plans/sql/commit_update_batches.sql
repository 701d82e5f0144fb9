WITH latest AS (
  SELECT *, min(received_at) OVER (PARTITION BY quake_id) AS first_at
  FROM quake_updates
  WHERE batch_id NOT IN (SELECT batch_id FROM quake_updates ANTI JOIN $reports USING (update_id))
  QUALIFY row_number() OVER (PARTITION BY quake_id ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT quake_id, u.time_utc, u.mag, u.place, u.lon, u.lat, u.depth_km,
       coalesce(ingested_at, first_at) AS ingested_at, received_at AS updated_at,
       CASE WHEN q.quake_id IS NULL THEN 'inserted'
            WHEN (u.time_utc, u.mag, u.place, u.lon, u.lat, u.depth_km)
                 IS DISTINCT FROM (q.time_utc, q.mag, q.place, q.lon, q.lat, q.depth_km)
            THEN 'changed' ELSE 'confirmed' END AS outcome
FROM latest AS u LEFT JOIN quakes AS q USING (quake_id)
UNION ALL BY NAME
SELECT * EXCLUDE (raw, source_name), 'untouched' AS outcome
FROM quakes ANTI JOIN latest USING (quake_id)
