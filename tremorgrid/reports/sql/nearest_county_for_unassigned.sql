WITH outlines AS (SELECT county_fips AS id, geom FROM counties),
unassigned AS (SELECT quake_id, lon, lat FROM quakes ANTI JOIN $silver USING (quake_id)),
distances AS (
  SELECT quake_id, id, x2 - x1 AS dx, y2 - y1 AS dy,
         greatest(0, least(1, ((lon - x1) * dx + (lat - y1) * dy) / (dx * dx + dy * dy))) AS along,
         sqrt(pow(lon - x1 - along * dx, 2) + pow(lat - y1 - along * dy, 2)) AS distance
  FROM unassigned JOIN $edges
    ON lon BETWEEN least(x1, x2) - 1.1 AND greatest(x1, x2) + 1.1
   AND lat BETWEEN least(y1, y2) - 1.1 AND greatest(y1, y2) + 1.1
  WHERE x1 <> x2 OR y1 <> y2
),
nearest AS (
  SELECT *, min(distance) OVER (PARTITION BY quake_id) AS smallest
  FROM distances
  QUALIFY smallest <= 1 AND distance - smallest <= 1e-9
)
SELECT quake_id, min(id) AS county_fips, min(distance) AS distance_deg
FROM unassigned LEFT JOIN nearest USING (quake_id)
GROUP BY quake_id
