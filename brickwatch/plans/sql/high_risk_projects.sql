-- Delay signals of projects by builders in the two worst tiers.
-- uses: mart_delay_features
SELECT project_name, builder_name, locality, feat_builder_risk_tier, is_delayed,
       feat_approved_units, feat_builder_avg_delay_days, feat_builder_delay_rate_pct,
       feat_complaints_per_100_units, feat_locality_inventory_months,
       feat_locality_absorption_rate, feat_oversupply_flag
FROM mart_delay_features
WHERE feat_builder_risk_tier >= 3
