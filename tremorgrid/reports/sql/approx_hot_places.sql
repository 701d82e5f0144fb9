WITH named AS (
  SELECT regexp_replace(
           translate(trim(place, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '^\d+ km [nesw]{1,3} of ', '') AS locality
  FROM quakes
)
SELECT locality, count(*) AS approx_count
FROM named
WHERE locality <> ''
GROUP BY locality
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
