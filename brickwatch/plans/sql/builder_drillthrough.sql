-- The price and feature rows of builders in the worst tier.
-- uses: mart_builder_scorecard, mart_price_fairness, mart_delay_features
SELECT source_mart, lower(trim(builder_name, ' ')) AS builder_key,
       project_id, project_name, locality, premium_over_market_pct, is_delayed
FROM (
    SELECT 'price' AS source_mart, * EXCLUDE (builder_key) FROM mart_price_fairness
    UNION ALL BY NAME
    SELECT 'features' AS source_mart, * FROM mart_delay_features
)
WHERE builder_key IN (SELECT s.builder_key FROM mart_builder_scorecard s WHERE risk_tier = 4)
