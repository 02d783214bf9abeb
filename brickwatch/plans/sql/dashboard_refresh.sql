-- All 24 headline measures over the whole marts.
-- uses: mart_builder_scorecard, mart_supply_demand, mart_price_fairness, mart_delay_features
WITH pages(page, measures) AS (
    SELECT 'overview', MAP {
        'total_projects': (SELECT count(*) FROM mart_price_fairness),
        'total_builders': count(DISTINCT builder_key),
        'total_transactions': (SELECT ifnull(sum(units_sold), 0) FROM mart_supply_demand),
        'avg_delay_days': avg(avg_delay_days)}
    FROM mart_builder_scorecard
    UNION ALL
    SELECT 'builder', MAP {
        'avg_delay_months': avg(avg_delay_months),
        'avg_on_time_pct': avg(on_time_pct),
        'avg_complaint_rate': avg(complaints_per_100_units),
        'critical_builders': count(*) FILTER (risk_tier = 4),
        'high_risk_builders': count(*) FILTER (risk_tier >= 3)}
    FROM mart_builder_scorecard
    UNION ALL
    SELECT 'market', MAP {
        'total_inventory_months': avg(months_of_inventory),
        'avg_absorption_rate': avg(absorption_rate_pct),
        'oversupplied_localities': count(DISTINCT locality) FILTER (oversupply_flag),
        'total_supply': ifnull(sum(units_approved), 0),
        'total_demand': ifnull(sum(units_sold), 0),
        'supply_demand_ratio': ifnull(sum(units_approved) / nullif(sum(units_sold), 0), 0)}
    FROM mart_supply_demand
    UNION ALL
    SELECT 'price', MAP {
        'overpriced_count': count(*) FILTER (overpriced_flag),
        'overpriced_pct': ifnull(100 * avg(overpriced_flag::INT), 0),
        'avg_premium_pct': avg(premium_over_market_pct),
        'avg_launch_price': avg(launch_price_per_sqft),
        'avg_market_price': avg(market_median_per_sqft)}
    FROM mart_price_fairness
    UNION ALL
    SELECT 'delay', MAP {
        'delayed_projects': count(*) FILTER (is_delayed = 1),
        'delay_rate': ifnull(100 * avg(ifnull(is_delayed, 0)), 0),
        'avg_builder_experience': avg(feat_builder_experience),
        'avg_planned_duration': avg(feat_planned_duration_days)}
    FROM mart_delay_features
)
SELECT page, unnest(map_keys(measures)) AS measure_name,
       unnest(map_values(measures)) AS measure_value
FROM pages
