WITH origins AS (
  SELECT quake_id, mag, lon, lat FROM quakes WHERE mag >= 4.5 AND abs(lon) <= 180 AND abs(lat) <= 90
),
targets AS (SELECT DISTINCT * FROM sites)
SELECT quake_id, mag, count(km) AS site_count,
       count(DISTINCT target.portfolio_id) AS portfolio_count,
       coalesce(sum(target.insured_usd), 0)::BIGINT AS insured_usd, min(km) AS nearest_km
FROM origins LEFT JOIN (FROM $nearby WHERE km <= 10) ON origin.quake_id = quake_id
GROUP BY quake_id, mag
