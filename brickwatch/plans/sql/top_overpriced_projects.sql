-- The fifteen flagged projects with the highest premium.
-- uses: mart_price_fairness
SELECT row_number() OVER (ORDER BY premium_over_market_pct DESC, project_id)::INT AS premium_rank,
       project_id, project_name, builder_name, locality, premium_over_market_pct
FROM mart_price_fairness
WHERE overpriced_flag
QUALIFY premium_rank <= 15
