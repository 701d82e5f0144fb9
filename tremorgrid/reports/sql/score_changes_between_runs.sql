WITH points AS (
  SELECT *, time_utc >= TIMESTAMPTZ '2024-01-23 00:00:00+00' AS recent,
         received_at IS NULL AND time_utc >= TIMESTAMPTZ '2024-01-16 00:00:00+00' AS in_old,
         seq = max(seq) OVER (PARTITION BY quake_id) AND recent AS in_new
  FROM $versions
),
members AS (
  SELECT county_fips, quake_id, bool_or(in_old) AS was_counted, bool_or(in_new) AS is_counted,
         bool_or(in_old AND recent) AS still_recent
  FROM $points_by_county WHERE mag >= 2.5 AND (in_old OR in_new)
  GROUP BY ALL
),
counts AS (
  SELECT county_fips, unnest(['old', 'new']) AS run,
         unnest([count(*) FILTER (was_counted), count(*) FILTER (is_counted)]) AS quakes_14d,
         count(*) FILTER (NOT was_counted) AS entered,
         count(*) FILTER (NOT is_counted AND NOT still_recent) AS aged_out,
         count(*) FILTER (NOT is_counted AND still_recent) AS revised_out
  FROM members GROUP BY county_fips
),
runs AS (FROM $scored)
SELECT county_fips, a.quakes_14d AS old_count, b.quakes_14d AS new_count,
       a.risk_score AS old_score, b.risk_score AS new_score, a.entered, a.aged_out, a.revised_out
FROM runs AS a JOIN runs AS b USING (county_fips)
WHERE a.run = 'old' AND a.risk_score <> b.risk_score
