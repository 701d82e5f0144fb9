-- Each well-formed update once.
SELECT DISTINCT * FROM quake_updates
WHERE quake_id IS NOT NULL AND time_utc IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
