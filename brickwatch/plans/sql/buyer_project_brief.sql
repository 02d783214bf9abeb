-- Price, builder and market of each active project.
-- uses: report_price_fairness, scorecard_per_builder, complaint_summary
-- uses: supply_demand_dense_calendar
SELECT project_id, project_name, builder_name, locality,
       premium_over_market_pct, price_classification,
       risk_tier, on_time_pct, complaints_per_100_units,
       ifnull(pending_complaints, 0) AS pending_complaints,
       months_of_inventory, oversupply_flag
FROM (SELECT *, lower(builder_name) AS builder_key FROM report_price_fairness)
LEFT JOIN scorecard_per_builder USING (builder_key)
LEFT JOIN complaint_summary USING (builder_key)
LEFT JOIN (
    FROM supply_demand_dense_calendar
    WHERE report_quarter <= DATE '2025-12-31'
    QUALIFY report_quarter = max(report_quarter) OVER (PARTITION BY locality)
) USING (locality)
