WITH bronze AS (
  SELECT quake_id, time_utc, mag, lon, lat
  FROM $versions
  QUALIFY seq = max(seq) OVER (PARTITION BY quake_id)
)
SELECT 'fortnight' AS lookup_name, * FROM bronze
WHERE time_utc >= TIMESTAMPTZ '2024-01-23 00:00:00+00'
UNION ALL
SELECT 'month', * FROM bronze
WHERE time_utc >= TIMESTAMPTZ '2023-11-01 00:00:00+00'
  AND time_utc < TIMESTAMPTZ '2023-12-01 00:00:00+00'
UNION ALL
SELECT 'box', * FROM bronze WHERE lon BETWEEN -126 AND -121 AND lat BETWEEN 36 AND 42
