-- Every edge of outlines(id, geom). The last vertex of a ring is joined to its first, (x0, y0).
SELECT id, polygon_no, ring_no, vertex_no, first(x) OVER ring AS x0, first(y) OVER ring AS y0,
       x AS x1, y AS y1,
       coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2,
       coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
FROM $vertices
WINDOW ring AS (PARTITION BY id, polygon_no, ring_no ORDER BY vertex_no)
