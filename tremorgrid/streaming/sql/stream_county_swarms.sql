WITH points AS (
  FROM $reports
  QUALIFY row_number() OVER (PARTITION BY quake_id ORDER BY received_at, update_id) = 1
),
pauses AS (
  SELECT *, epoch_us(time_utc)
            - epoch_us(lag(time_utc) OVER (PARTITION BY county_fips ORDER BY time_utc)) AS pause_us
  FROM $points_by_county
),
numbered AS (
  SELECT *, count(*) FILTER (pause_us > 86400000000)
              OVER (PARTITION BY county_fips ORDER BY time_utc) AS burst_no
  FROM pauses
)
SELECT county_fips, min(time_utc) AS first_at, max(time_utc) AS last_at, count(*) AS quake_count,
       max(mag) AS max_mag
FROM numbered
GROUP BY county_fips, burst_no
HAVING count(*) >= 3
