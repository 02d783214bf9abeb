-- Each project's planned duration, delay and outcome.
-- uses: project_outcomes
SELECT project_id, builder_key, planned_duration_days, delay_days,
       (delay_days <= 0) IS TRUE AS delivered_on_time,
       is_delayed
FROM project_outcomes
