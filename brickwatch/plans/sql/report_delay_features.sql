-- The delay label and features without the marts, once per spelling of the project's builder.
-- uses: project_outcomes, complaint_density, builder_delay_tier
WITH history AS (
    SELECT builder_key,
           count(*) AS completed,
           round(sum(delay_days) / count(delay_days))::INT AS mean_delay,
           round(1000 * ifnull(sum(is_delayed), 0) / nullif(count(actual_completion_date), 0))
               ::DECIMAL(17) * 0.1 AS late_pct
    FROM project_outcomes
    WHERE project_status = 'completed'
    GROUP BY ALL
)
SELECT project_id, project_name, trim(p.builder_name, ' ') AS builder_name, locality, district,
       registration_date, expected_completion_date, actual_completion_date, project_status,
       is_delayed,
       approved_units AS feat_approved_units,
       planned_duration_days AS feat_planned_duration_days,
       ifnull(mean_delay, 0) AS feat_builder_avg_delay_days,
       ifnull(late_pct, 50) AS feat_builder_delay_rate_pct,
       ifnull(completed, 0) AS feat_builder_experience,
       ifnull(paired_rate, 0) AS feat_complaints_per_100_units,
       ifnull(delay_tier, 2) AS feat_builder_risk_tier,
       12::DECIMAL(18, 1) AS feat_locality_inventory_months,
       50::DECIMAL(18, 1) AS feat_locality_absorption_rate,
       0 AS feat_oversupply_flag,
       date_diff('day', min(registration_date) OVER (), registration_date)::INT
           AS feat_approval_lag_days
FROM project_outcomes p
LEFT JOIN history USING (builder_key)
LEFT JOIN complaint_density USING (builder_key)
LEFT JOIN builder_delay_tier USING (builder_key)
WHERE planned_duration_days IS NOT NULL
  AND project_status IN ('ongoing', 'completed', 'new_launch')
