SELECT update_id, quake_id, received_at,
       lag(mag) OVER (PARTITION BY quake_id ORDER BY seq) AS old_mag, mag AS new_mag,
       if(mag >= 2.5, 'up', 'down') AS direction
FROM $versions
QUALIFY seq > 1 AND coalesce(old_mag >= 2.5, false) <> coalesce(new_mag >= 2.5, false)
