WITH revisions AS (
  SELECT greatest(floor((epoch(valid_from) - epoch(time_utc)) / 86400), 0)::INT AS age_days,
         coalesce(mag >= 2.5, false) AS is_strong,
         lag(is_strong) OVER (PARTITION BY quake_id ORDER BY version_no) AS was_strong
  FROM $distinct_versions
  QUALIFY version_no > 1
)
SELECT age_days, count(*) AS revisions,
       count(*) FILTER (is_strong <> was_strong) AS threshold_crossings, max(share) AS share_so_far
FROM (SELECT *, cume_dist() OVER (ORDER BY age_days) AS share FROM revisions)
GROUP BY age_days
