-- Each version of each event that differs from the one before, with its period.
WITH starts AS (
  SELECT *, struct_pack(time_utc, mag, place, lon, lat, depth_km) AS payload
  FROM $versions
  QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY quake_id ORDER BY seq)
)
SELECT quake_id, (row_number() OVER event)::INT AS version_no,
       time_utc, mag, place, lon, lat, depth_km,
       coalesce(received_at, updated_at) AS valid_from, lead(received_at) OVER event AS valid_to
FROM starts
WINDOW event AS (PARTITION BY quake_id ORDER BY seq)
