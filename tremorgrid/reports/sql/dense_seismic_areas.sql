WITH nodes AS (
  SELECT [floor(lon * 16)::INT, floor(lat * 16)::INT] AS node, count(*) AS quake_count
  FROM quakes WHERE abs(lon) <= 180 AND abs(lat) <= 90
  GROUP BY ALL HAVING count(*) >= 5
),
links AS (
  SELECT a.node AS one, b.node AS other
  FROM nodes AS a JOIN nodes AS b
    ON b.node[1] BETWEEN a.node[1] - 1 AND a.node[1] + 1 AND abs(a.node[2] - b.node[2]) <= 1
)
SELECT node[1] AS cell_x, node[2] AS cell_y, quake_count,
       component[1] AS area_x, component[2] AS area_y, count(*) OVER area AS area_cells,
       (sum(quake_count) OVER area)::BIGINT AS area_quakes
FROM nodes JOIN $components USING (node)
WINDOW area AS (PARTITION BY component)
