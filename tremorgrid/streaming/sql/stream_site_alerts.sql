WITH origins AS (FROM sites),
targets AS (FROM $reports WHERE mag >= 4)
SELECT origin.site_id, target.quake_id, target.mag, target.received_at AS alerted_at,
       km AS distance_km
FROM $nearby
WHERE km <= 25
QUALIFY row_number() OVER (
  PARTITION BY origin.site_id ORDER BY target.received_at, target.update_id) = 1
