WITH objects AS (
  SELECT source_name, ingested_at, if(json_valid(raw), raw, NULL) -> 'properties' AS properties
  FROM quakes
),
entries AS (SELECT *, unnest(json_keys(properties)) AS property_name FROM objects)
SELECT source_name, property_name,
       CASE left((properties -> property_name)::VARCHAR, 1)
         WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN '"' THEN 'string'
         WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS quake_count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM entries
GROUP BY ALL
