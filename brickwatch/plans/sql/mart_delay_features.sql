-- The delay label and features, once per scorecard row of the project's builder.
-- uses: project_outcomes, builder_history, mart_builder_scorecard, latest_market_snapshot
SELECT project_id, project_name, p.builder_name, locality, p.district, expected_completion_date,
       is_delayed,
       ifnull(approved_units, 0) AS feat_approved_units,
       planned_duration_days AS feat_planned_duration_days,
       ifnull(builder_history.avg_delay_days, 0) AS feat_builder_avg_delay_days,
       ifnull(delay_rate_pct, 50) AS feat_builder_delay_rate_pct,
       ifnull(completed_projects, 0) AS feat_builder_experience,
       ifnull(complaints_per_100_units, 0) AS feat_complaints_per_100_units,
       ifnull(risk_tier, 2) AS feat_builder_risk_tier,
       ifnull(months_of_inventory, 12) AS feat_locality_inventory_months,
       ifnull(absorption_rate_pct, 50) AS feat_locality_absorption_rate,
       (oversupply_flag IS TRUE)::INT AS feat_oversupply_flag,
       0 AS feat_approval_lag_days
FROM project_outcomes p
LEFT JOIN builder_history USING (builder_key)
LEFT JOIN mart_builder_scorecard USING (builder_key)
LEFT JOIN latest_market_snapshot USING (locality)
WHERE launch_quarter IS NOT NULL AND project_status IN ('ongoing', 'completed', 'new_launch')
