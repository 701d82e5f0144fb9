WITH updates AS (
  SELECT update_id, source_name, count(*) AS copies,
         date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
         if(quake_id IS NULL OR lon IS NULL OR lat IS NULL, NULL,
            epoch_us(received_at) - epoch_us(time_utc)) AS lag_us
  FROM quake_updates GROUP BY ALL
)
SELECT source_name, hour_start, sum(copies)::BIGINT AS delivered, count(*) AS reports,
       count(*) - count(lag_us) AS malformed, count(*) FILTER (lag_us > 86400000000) AS late,
       count(*) FILTER (lag_us < 0) AS future_dated, floor(max(lag_us) / 1000)::BIGINT AS max_lag_ms
FROM updates
GROUP BY ALL
