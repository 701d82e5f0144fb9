-- Each county with every other one whose rings have a point in common with its own.
WITH outlines AS (SELECT county_fips AS id, geom FROM counties),
edges AS (
  SELECT *, least(x1, x2) AS west, greatest(x1, x2) AS east,
         least(y1, y2) AS south, greatest(y1, y2) AS north
  FROM $edges
),
strips AS (SELECT *, unnest(range(floor(8 * west)::INT, floor(8 * east)::INT + 1)) AS i FROM edges),
tiles AS (
  SELECT *, unnest(range(floor(8 * south)::INT, floor(8 * north)::INT + 1)) AS j FROM strips
)
SELECT DISTINCT a.id AS county_fips, b.id AS neighbour
FROM tiles AS a JOIN tiles AS b USING (i, j)
WHERE a.id <> b.id
  AND a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
  AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
