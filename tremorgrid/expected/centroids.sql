-- The area and area-weighted centre of each of outlines(id, geom).
WITH triangles AS (
  SELECT *, ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS area FROM $edges
),
weighted AS (
  SELECT *, if(ring_no = 0, area, -area)
            * sign(sum(area) OVER (PARTITION BY id, polygon_no, ring_no)) AS weight
  FROM triangles
)
SELECT id, coalesce(sum(weight), 0) AS area_deg2,
       if(area_deg2 > 0, sum(weight * (x0 + x1 + x2)) / 3 / area_deg2, NULL) AS centroid_lon,
       if(area_deg2 > 0, sum(weight * (y0 + y1 + y2)) / 3 / area_deg2, NULL) AS centroid_lat
FROM outlines LEFT JOIN weighted USING (id)
GROUP BY id
