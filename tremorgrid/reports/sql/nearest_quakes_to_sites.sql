WITH origins AS (SELECT DISTINCT * FROM sites),
targets AS (
  SELECT quake_id, mag, lon, lat FROM quakes
  WHERE mag >= 2.5 AND time_utc >= TIMESTAMPTZ '2024-01-16 00:00:00+00'
)
SELECT origin.site_id,
       (row_number() OVER (
          PARTITION BY origin.site_id ORDER BY round(km * 1000), target.quake_id))::INT AS rank_no,
       target.quake_id, km AS distance_km, target.mag
FROM $nearby
WHERE km <= 50
QUALIFY rank_no <= 3
