-- Every county's count at each midnight that has a full look-back of history.
WITH days AS (SELECT DATE '2023-10-10' + range::INT AS score_date FROM range(113))
SELECT score_date, c.county_fips, count(quake_id) AS quakes_14d
FROM counties AS c
JOIN days ON true
LEFT JOIN (FROM $silver WHERE mag >= 2.5) AS q
  ON q.county_fips = c.county_fips
 AND epoch_us(time_utc) >= epoch_us(score_date - 14) AND epoch_us(time_utc) < epoch_us(score_date)
GROUP BY ALL
