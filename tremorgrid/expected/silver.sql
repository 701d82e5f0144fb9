-- Each stored event with every county that strictly contains it.
WITH points AS (FROM quakes)
SELECT assigned.*, county_name, state_fips
FROM $points_by_county AS assigned JOIN counties USING (county_fips)
