SELECT (row_number() OVER (ORDER BY time_utc DESC, quake_id))::INT AS rank_no, quake_id,
       replace(strftime(time_utc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
         AS time_iso,
       mag, place, lon, lat, depth_km
FROM quakes
WHERE mag >= 0 AND time_utc
  BETWEEN TIMESTAMPTZ '2023-12-31 00:00:00+00' AND TIMESTAMPTZ '2024-01-30 00:00:00+00'
QUALIFY rank_no <= 20000
