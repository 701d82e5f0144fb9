-- Each event that another network reported too, with its group.
WITH candidates AS (SELECT *, 2000000 AS max_age_us FROM quakes),
links AS (
  SELECT unnest([later.quake_id, earlier.quake_id]) AS one,
         unnest([earlier.quake_id, later.quake_id]) AS other
  FROM $close_events WHERE later.source_name <> earlier.source_name
),
nodes AS (SELECT DISTINCT one AS node FROM links)
SELECT quake_id, first(quake_id) OVER (linked ORDER BY ingested_at, quake_id) AS preferred_id,
       count(*) OVER linked AS group_size, count(DISTINCT source_name) OVER linked AS source_count
FROM quakes JOIN $components ON node = quake_id
WINDOW linked AS (PARTITION BY component)
