-- Each event's stored row and then its updates, numbered by seq. A stored row has no received_at.
SELECT *, row_number() OVER (
         PARTITION BY quake_id ORDER BY received_at NULLS FIRST, update_id) AS seq
FROM (FROM quakes UNION ALL BY NAME FROM $reports)
