WITH outlines AS (SELECT county_fips AS id, geom FROM counties)
SELECT county_fips, state_fips, county_name, quakes_14d, risk_score,
       coalesce(len(flatten(flatten(geom))), 0)::INT AS vertex_count, area_deg2 AS signed_area
FROM outlines JOIN $centroids USING (id) JOIN $county_scores ON id = county_fips
