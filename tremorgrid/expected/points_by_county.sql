-- Each row of points with every county that strictly contains it.
WITH outlines AS (SELECT county_fips AS id, geom FROM counties)
SELECT * EXCLUDE (id), id AS county_fips FROM $contained
