WITH periods AS (
  SELECT source_name, TIMESTAMPTZ '2023-12-31 00:00:00+00' AS opens,
         TIMESTAMPTZ '2024-02-06 00:00:00+00' AS closes
  FROM (SELECT source_name FROM feed_polls UNION SELECT source_name FROM ingest_marks)
),
ranges AS (SELECT * EXCLUDE (body) FROM $polls WHERE start_time < end_time),
covered AS (
  SELECT source_name, start_time, end_time
  FROM ranges JOIN periods USING (source_name)
  WHERE outcome = 'ok' AND start_time < closes AND end_time > opens
  UNION ALL
  SELECT source_name, unnest([opens, closes]), unnest([opens, closes]) FROM periods
),
gaps AS (
  SELECT source_name,
         max(end_time) OVER (PARTITION BY source_name ORDER BY start_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
         start_time AS gap_end
  FROM covered
  QUALIFY gap_start < gap_end
)
SELECT source_name, gap_start, gap_end,
       count(*) FILTER (outcome <> 'ok' AND start_time < gap_end AND end_time > gap_start)
         AS failed_polls
FROM gaps LEFT JOIN ranges USING (source_name)
GROUP BY ALL
