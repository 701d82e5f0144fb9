WITH outlines AS (FROM $zone_outlines)
SELECT id AS zone_id, area_deg2, centroid_lon, centroid_lat FROM $centroids
