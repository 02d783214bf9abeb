-- Delivery and complaint record per trimmed builder name and district.
-- uses: project_outcomes, complaint_summary
WITH delivered AS (
    SELECT builder_key, trim(builder_name, ' ') AS builder_name, district,
           count(*) AS total_projects,
           sum(approved_units)::BIGINT AS total_units,
           count(actual_completion_date) AS completed_projects,
           round(sum(delay_days) / count(delay_days))::INT AS avg_delay_days,
           round(sum(delay_days) / (3 * count(delay_days)))::DECIMAL(17) * 0.1 AS avg_delay_months,
           max(delay_days) AS worst_delay_days,
           count(*) FILTER (is_delayed = 0) AS on_time_count
    FROM project_outcomes
    GROUP BY 1, 2, 3
)
SELECT d.*,
       round(1000 * on_time_count / nullif(completed_projects, 0))::DECIMAL(17) * 0.1
           AS on_time_pct,
       ifnull(c.total_complaints, 0) AS total_complaints,
       ifnull(c.avg_resolution_days, 0) AS avg_resolution_days,
       round(10000 * ifnull(c.total_complaints, 0) / nullif(total_units, 0))::DECIMAL(16) * 0.01
           AS complaints_per_100_units
FROM delivered d LEFT JOIN complaint_summary c USING (builder_key)
WHERE total_projects >= 3
