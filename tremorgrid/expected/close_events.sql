-- Each of candidates with every one at most 10 km away and at most max_age_us microseconds older.
WITH placed AS (
  SELECT quake_id, source_name, mag, lon, lat, epoch_us(time_utc) AS t, max_age_us
  FROM candidates WHERE abs(lon) <= 180 AND abs(lat) <= 90
)
SELECT later, earlier
FROM placed AS later
JOIN placed AS earlier ON earlier.t BETWEEN later.t - later.max_age_us AND later.t
WHERE abs(earlier.lat - later.lat) < 0.1
  AND 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(earlier.lat - later.lat) / 2), 2)
        + cos(radians(later.lat)) * cos(radians(earlier.lat))
          * pow(sin(radians(earlier.lon - later.lon) / 2), 2)))) <= 10
