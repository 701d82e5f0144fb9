WITH outlines AS (SELECT DISTINCT ON (zone_id) zone_id AS id, geom FROM zones),
edges AS (FROM $edges)
SELECT id AS zone_id,
       count(*) FILTER (a.polygon_no = b.polygon_no AND a.ring_no = b.ring_no) // 2
         AS self_crossings,
       count(*) FILTER (a.polygon_no = b.polygon_no AND a.ring_no < b.ring_no) AS ring_crossings,
       count(*) FILTER (a.polygon_no < b.polygon_no) AS polygon_crossings
FROM edges AS a JOIN edges AS b USING (id)
WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
GROUP BY id
