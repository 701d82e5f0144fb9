-- Every item of every good poll, with its values and the reason why it is unusable, if it is.
WITH lists AS (
  SELECT poll_id, fetched_at, json_extract(if(outcome = 'ok', body, '{}'), '$.features[*]') AS items
  FROM $polls
),
items AS (
  SELECT poll_id, fetched_at, (generate_subscripts(items, 1) - 1)::INT AS feature_no,
         unnest(items) AS raw
  FROM lists
)
SELECT *, raw ->> '$.id' AS quake_id,
       epoch_ms(try_cast(raw ->> '$.properties.time' AS BIGINT)) AT TIME ZONE 'UTC' AS time_utc,
       try_cast(raw ->> '$.properties.mag' AS DOUBLE) AS mag,
       raw ->> '$.properties.place' AS place,
       try_cast(raw ->> '$.geometry.coordinates[0]' AS DOUBLE) AS lon,
       try_cast(raw ->> '$.geometry.coordinates[1]' AS DOUBLE) AS lat,
       try_cast(raw ->> '$.geometry.coordinates[2]' AS DOUBLE) AS depth_km,
       CASE WHEN quake_id IS NULL THEN 'no_id' WHEN time_utc IS NULL THEN 'no_time'
            WHEN lon IS NULL THEN 'no_lon' WHEN lat IS NULL THEN 'no_lat' END AS reason
FROM items
