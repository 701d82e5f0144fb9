SELECT quake_id, time_utc, mag, place, lon, lat, depth_km,
       if(json_valid(raw), raw, NULL) ->> '$.properties.status' AS raw_status,
       ingested_at, updated_at
FROM $quakes_after_polls
