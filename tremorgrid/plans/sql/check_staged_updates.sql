WITH updates AS (SELECT DISTINCT * FROM quake_updates),
cells AS (
  SELECT batch_id, update_id, unnest(['quake_id', 'time_utc', 'lon', 'lat']) AS column_name,
         unnest([quake_id IS NULL, time_utc IS NULL, lon IS NULL, lat IS NULL]) AS is_null
  FROM updates
),
repeats AS (FROM updates QUALIFY count(quake_id) OVER (PARTITION BY batch_id, quake_id) > 1)
SELECT batch_id, column_name, 'not_null' AS test_name, count(*) AS failures,
       count(*) AS failing_rows, min(update_id) AS first_update_id
FROM cells WHERE is_null GROUP BY ALL
UNION ALL
SELECT batch_id, 'quake_id', 'unique', count(DISTINCT quake_id), count(*), min(update_id)
FROM repeats GROUP BY ALL
