-- The price page's measures per launch year.
-- uses: mart_price_fairness
SELECT year(launch_quarter)::INT AS launch_year,
       count(*) FILTER (overpriced_flag) AS overpriced_count,
       100 * avg(overpriced_flag::INT) AS overpriced_pct,
       avg(premium_over_market_pct) AS avg_premium_pct,
       avg(launch_price_per_sqft) AS avg_launch_price,
       avg(market_median_per_sqft) AS avg_market_price
FROM mart_price_fairness
GROUP BY 1
