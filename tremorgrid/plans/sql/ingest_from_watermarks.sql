WITH marked AS (
  SELECT source_name, last_success_ts AS old_mark, quake_id, time_utc,
         coalesce(time_utc >= old_mark - INTERVAL 720 HOURS, true) AS taken
  FROM $reports FULL JOIN ingest_marks USING (source_name)
)
SELECT source_name, old_mark,
       count(quake_id) FILTER (taken) AS rows_taken,
       count(quake_id) FILTER (NOT taken) AS rows_too_old,
       count(DISTINCT quake_id)
         FILTER (taken AND quake_id NOT IN (SELECT quake_id FROM quakes)) AS new_quakes,
       greatest(old_mark, max(time_utc) FILTER (taken)) AS new_mark
FROM marked
GROUP BY source_name, old_mark
