-- Each zone of a supported coordinate system once, as (id, geom) in longitude and latitude.
SELECT DISTINCT ON (zone_id) zone_id AS id,
       if(srid = 3857,
          [[[{'x': degrees(v.x / 6378137), 'y': degrees(2 * atan(exp(v.y / 6378137)) - pi() / 2)}
             FOR v IN ring] FOR ring IN polygon] FOR polygon IN geom],
          geom) AS geom
FROM zones
WHERE srid IS NULL OR srid IN (4326, 4269, 3857)
