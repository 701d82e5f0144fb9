-- The event and county pairs that count at the snapshot time.
WITH points AS (FROM quakes WHERE mag >= 2.5 AND time_utc >= TIMESTAMPTZ '2024-01-16 00:00:00+00')
FROM $points_by_county
