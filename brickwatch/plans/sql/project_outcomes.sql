-- Every loaded project with its builder key, durations and outcome.
SELECT *,
       lower(trim(builder_name, ' ')) AS builder_key,
       date_trunc('quarter', registration_date)::DATE AS launch_quarter,
       date_diff('day', registration_date, expected_completion_date)::INT AS planned_duration_days,
       date_diff('day', expected_completion_date, actual_completion_date)::INT AS delay_days,
       (delay_days > 0)::INT AS is_delayed
FROM registered_projects
