WITH outlines AS (FROM $zone_outlines),
points AS (FROM quakes),
counts AS (
  SELECT id AS zone_id, count(quake_id) AS quakes_total,
         count(*) FILTER (mag >= 2.5 AND time_utc >= TIMESTAMPTZ '2024-01-16 00:00:00+00')
           AS quakes_14d
  FROM outlines LEFT JOIN $contained USING (id)
  GROUP BY id
)
SELECT * EXCLUDE (drivers) FROM $scored
