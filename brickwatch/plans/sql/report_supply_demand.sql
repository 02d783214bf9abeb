-- The market mart of dated rows and trimmed localities, with a health label.
-- uses: dated_projects AS registered_projects, dated_sales AS property_registrations
-- uses: mart_supply_demand
SELECT locality, district, report_quarter, units_approved, units_sold,
       median_price_per_sqft AS median_price_psf,
       round(total_transaction_value_inr * 0.0000001, 2)::DECIMAL(18, 2) AS total_txn_value_cr,
       rolling_4q_supply, rolling_4q_demand, absorption_rate_pct, months_of_inventory,
       qoq_demand_growth_pct, oversupply_flag,
       CASE WHEN months_of_inventory <= 6 THEN 'Undersupplied'
            WHEN months_of_inventory <= 12 THEN 'Healthy'
            WHEN months_of_inventory <= 18 THEN 'Watch'
            ELSE 'Oversupplied' END AS market_health
FROM mart_supply_demand
