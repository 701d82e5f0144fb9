WITH fields AS (
  SELECT quake_id, json_extract(if(json_valid(raw), raw, NULL) -> 'properties',
           ['$.status', '$.type', '$.magType', '$.quality.grade', '$.felt', '$.nst', '$.updated'])
           AS items
  FROM quakes
),
typed AS (
  SELECT quake_id,
         [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN items] AS texts,
         [try_cast(regexp_extract(v::VARCHAR, '^(-?\d+(\.0+)?|"\d+")$').trim('"') AS BIGINT)
          FOR v IN items] AS numbers
  FROM fields
)
SELECT quake_id, texts[1] AS review_status, texts[2] AS event_type, texts[3] AS mag_type,
       texts[4] AS quality_grade, numbers[5] AS felt_reports, numbers[6] AS station_count,
       epoch_ms(numbers[7]) AT TIME ZONE 'UTC' AS source_updated_at
FROM typed
