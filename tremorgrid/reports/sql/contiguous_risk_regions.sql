WITH nodes AS (
  SELECT county_fips AS node, count(*) AS quakes_14d FROM $counted_quakes GROUP BY ALL
),
links AS (
  SELECT county_fips AS one, neighbour AS other FROM $neighbours
  WHERE county_fips IN (SELECT node FROM nodes) AND neighbour IN (SELECT node FROM nodes)
)
SELECT node AS county_fips, quakes_14d, component AS region_id,
       count(*) OVER region AS region_counties,
       (sum(quakes_14d) OVER region)::BIGINT AS region_quakes
FROM nodes JOIN $components USING (node)
WINDOW region AS (PARTITION BY component)
