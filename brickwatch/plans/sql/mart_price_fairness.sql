-- Launch-quarter price level against the market. Both are whole numbers of 1/2400 rupee.
-- uses: project_outcomes, quarterly_price_stats
WITH levels AS (
    SELECT locality, registration_quarter AS launch_quarter, trailing_4q_txn_count,
           round(median_price * 2400) AS launch, round(trailing_4q_median * 2400) AS market
    FROM quarterly_price_stats
)
SELECT project_id, project_name, builder_name, builder_key, locality, district,
       registration_date, launch_quarter,
       ifnull(approved_units, 0) AS approved_units,
       project_status,
       round(launch / 2400)::INT AS launch_price_per_sqft,
       round(market / 2400)::INT AS market_median_per_sqft,
       trailing_4q_txn_count AS market_txn_count,
       round(1000 * (launch - market) / market)::DECIMAL(17) * 0.1 AS premium_over_market_pct,
       premium_over_market_pct > 20 AS overpriced_flag
FROM project_outcomes JOIN levels USING (locality, launch_quarter)
