WITH windows AS (SELECT county_fips, unnest([7, 14, 30]) AS window_days FROM counties),
variants AS (SELECT *, unnest([1.5, 2.5, 3.5, 4.5])::DOUBLE AS min_mag FROM windows),
counts AS (
  SELECT county_fips, window_days, min_mag,
         count(*) FILTER (
           mag >= min_mag AND epoch_us(time_utc) >= epoch_us(DATE '2024-01-30' - window_days)
         ) AS quakes_14d
  FROM variants LEFT JOIN $silver USING (county_fips)
  GROUP BY ALL
)
SELECT county_fips, window_days, min_mag, quakes_14d AS quake_count, risk_score,
       risk_score - max(risk_score) FILTER (window_days = 14 AND min_mag = 2.5)
         OVER (PARTITION BY county_fips) AS score_shift
FROM $scored
