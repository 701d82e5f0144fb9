WITH scores AS (FROM $county_scores)
SELECT own.county_fips, own.quakes_14d, count(neighbour)::INT AS neighbour_count,
       (count(*) FILTER (other.quakes_14d > 0))::INT AS active_neighbours,
       coalesce(sum(other.quakes_14d), 0)::BIGINT AS neighbour_quakes,
       first(neighbour ORDER BY other.quakes_14d DESC, neighbour)
         FILTER (other.quakes_14d > 0) AS busiest_neighbour
FROM scores AS own
LEFT JOIN $neighbours USING (county_fips)
LEFT JOIN scores AS other ON other.county_fips = neighbour
GROUP BY own.county_fips, own.quakes_14d
