-- Launch price against market price per project.
-- uses: mart_price_fairness
SELECT project_id, project_name, builder_name, locality, market_median_per_sqft,
       launch_price_per_sqft, approved_units, premium_over_market_pct, overpriced_flag
FROM mart_price_fairness
