WITH bands AS (
  SELECT portfolio_id, risk_score, count(*) AS site_count,
         coalesce(sum(insured_usd), 0)::BIGINT AS insured_usd
  FROM $site_scores GROUP BY ALL
)
SELECT *, insured_usd / nullif(sum(insured_usd) OVER (PARTITION BY portfolio_id), 0) AS value_share
FROM bands
