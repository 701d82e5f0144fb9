WITH RECURSIVE candidates AS (
  SELECT *, 168 * 3600000000 AS max_age_us FROM quakes WHERE mag >= 2.5
),
parents AS MATERIALIZED (
  SELECT later.quake_id,
         first(earlier.quake_id ORDER BY earlier.t DESC, earlier.quake_id)
           FILTER (earlier.t < later.t AND earlier.mag >= later.mag) AS parent_id
  FROM $close_events GROUP BY ALL
),
lineage AS (
  SELECT *, quake_id AS root_id, 0 AS generation FROM parents WHERE parent_id IS NULL
  UNION ALL
  SELECT child.*, root_id, generation + 1
  FROM parents AS child JOIN lineage ON child.parent_id = lineage.quake_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM lineage
