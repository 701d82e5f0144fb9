WITH points AS (
  SELECT *, seq = max(seq) OVER (PARTITION BY quake_id) AS is_last FROM $versions
),
assigned AS (
  SELECT *, struct_pack(time_utc, mag, place, lon, lat, depth_km) AS payload FROM $points_by_county
),
changes AS (
  SELECT quake_id, county_fips, coalesce(new.payload, old.payload) AS shown,
         CASE WHEN old.seq IS NULL THEN 'insert' WHEN new.seq IS NULL THEN 'delete'
              ELSE 'update' END AS change_type
  FROM (FROM assigned WHERE received_at IS NULL) AS old
  FULL JOIN (FROM assigned WHERE is_last) AS new USING (quake_id, county_fips)
  WHERE old.payload IS DISTINCT FROM new.payload
)
SELECT quake_id, county_fips, change_type, shown.time_utc, shown.mag, shown.lon, shown.lat
FROM changes
