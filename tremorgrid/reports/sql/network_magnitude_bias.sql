WITH ratings AS (
  SELECT preferred_id, source_name, round(avg(mag), 6) AS mag
  FROM quakes JOIN $duplicate_groups USING (quake_id)
  WHERE mag IS NOT NULL
  GROUP BY ALL
),
compared AS (
  SELECT preferred_id, own.source_name, own.mag, round(avg(other.mag), 9) AS elsewhere
  FROM ratings AS own JOIN ratings AS other USING (preferred_id)
  WHERE own.source_name <> other.source_name
  GROUP BY ALL
)
SELECT source_name, count(*) AS shared_quakes, avg(mag - elsewhere) AS mean_difference,
       avg(abs(mag - elsewhere)) AS mean_absolute_difference,
       count(*) FILTER ((mag >= 2.5) <> (elsewhere >= 2.5)) AS threshold_disputes
FROM compared
GROUP BY source_name
