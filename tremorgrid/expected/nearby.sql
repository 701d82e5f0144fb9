-- Each of origins with each of targets within half a degree of latitude, and their distance.
SELECT origin, target,
       2 * 6371 * asin(sqrt(least(1,
         pow(sin(radians(target.lat - origin.lat) / 2), 2)
         + cos(radians(origin.lat)) * cos(radians(target.lat))
           * pow(sin(radians(target.lon - origin.lon) / 2), 2)))) AS km
FROM origins AS origin
JOIN targets AS target ON target.lat BETWEEN origin.lat - 0.5 AND origin.lat + 0.5
WHERE abs(origin.lon) <= 180 AND abs(origin.lat) <= 90
  AND abs(target.lon) <= 180 AND abs(target.lat) <= 90
