-- Each place of points(lon, lat) against all edges of every polygon whose box holds it.
WITH edges AS (FROM $edges),
boxes AS (
  SELECT id, polygon_no, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
  FROM edges GROUP BY ALL
),
sides AS (
  SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
  FROM (SELECT DISTINCT lon, lat FROM points)
  JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north
  JOIN edges USING (id, polygon_no)
  WHERE (lat - y1) * (lat - y2) <= 0
)
SELECT lon, lat, id, polygon_no,
       bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border,
       count(*) FILTER ((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1 AS odd
FROM sides
GROUP BY ALL
