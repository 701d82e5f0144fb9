WITH outlines AS (FROM $zone_outlines)
SELECT id AS zone_id, polygon_no, ring_no, vertex_no, x AS lon, y AS lat FROM $vertices
