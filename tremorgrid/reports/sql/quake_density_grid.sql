SELECT cells_per_degree, floor(lon * cells_per_degree)::INT AS cell_x,
       floor(lat * cells_per_degree)::INT AS cell_y, count(*) AS quake_count,
       count(*) FILTER (mag >= 2.5 AND time_utc >= TIMESTAMPTZ '2024-01-16 00:00:00+00')
         AS quakes_14d,
       max(mag) AS max_mag
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM quakes)
WHERE abs(lon) <= 180 AND abs(lat) <= 90
GROUP BY ALL
