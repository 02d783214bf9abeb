-- Each builder's dated, completed projects.
-- uses: project_outcomes
SELECT builder_key,
       count(*) AS completed_projects,
       round(sum(delay_days) / count(delay_days))::INT AS avg_delay_days,
       round(1000 * ifnull(sum(is_delayed), 0) / nullif(count(actual_completion_date), 0))
           ::DECIMAL(17) * 0.1 AS delay_rate_pct
FROM project_outcomes
WHERE project_status = 'completed' AND registration_date IS NOT NULL
GROUP BY ALL
