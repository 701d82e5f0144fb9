-- Every vertex of outlines(id, geom), with its position.
SELECT id, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, vertex_no::INT AS vertex_no,
       vertex.x AS x, vertex.y AS y
FROM (
  SELECT id, polygon_no, ring_no, generate_subscripts(ring, 1) - 1 AS vertex_no,
         unnest(ring) AS vertex
  FROM (
    SELECT id, polygon_no, generate_subscripts(polygon, 1) - 1 AS ring_no, unnest(polygon) AS ring
    FROM (
      SELECT id, generate_subscripts(geom, 1) - 1 AS polygon_no, unnest(geom) AS polygon
      FROM outlines
    )
  )
)
