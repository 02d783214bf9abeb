-- One profile per named locality.
-- uses: mart_supply_demand, latest_market_snapshot, mart_price_fairness, mart_delay_features
SELECT l.locality, market.*, l.months_of_inventory, l.oversupply_flag, prices.*, risks.*
FROM latest_market_snapshot l,
LATERAL (
    SELECT sum(units_approved)::BIGINT AS total_supply, sum(units_sold)::BIGINT AS total_demand
    FROM mart_supply_demand WHERE locality = l.locality
) market,
LATERAL (
    SELECT count(*) AS priced_projects,
           count(nullif(overpriced_flag, false)) AS overpriced_projects,
           avg(premium_over_market_pct) AS avg_premium_pct
    FROM mart_price_fairness WHERE locality = l.locality
) prices,
LATERAL (
    SELECT count(DISTINCT if(feat_builder_risk_tier >= 3, project_id, NULL)) AS high_risk_projects,
           count(DISTINCT if(is_delayed = 1, project_id, NULL)) AS delayed_projects
    FROM mart_delay_features WHERE locality = l.locality
) risks
WHERE l.locality IS NOT NULL
