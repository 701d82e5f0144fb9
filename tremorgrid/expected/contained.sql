-- Each row of points with the id of every outline that strictly contains it.
SELECT points.*, id
FROM points
JOIN (SELECT DISTINCT lon, lat, id FROM $ray_casts WHERE odd AND NOT on_border) USING (lon, lat)
