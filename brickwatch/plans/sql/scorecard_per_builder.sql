-- Reliability of each named builder.
-- uses: project_outcomes, complaint_summary
WITH measured AS (
    SELECT builder_key,
           count(DISTINCT district) AS district_count,
           count(*) AS total_projects,
           sum(ifnull(approved_units, 0))::BIGINT AS total_units,
           round(10 * sum(delay_days) / count(delay_days))::DECIMAL(17) * 0.1 AS avg_delay_days,
           round(sum(delay_days) / (3 * count(delay_days)))::DECIMAL(17) * 0.1 AS avg_delay_months,
           count(*) FILTER (is_delayed = 0) AS on_time_count,
           round(1000 * on_time_count / total_projects)::DECIMAL(17) * 0.1 AS on_time_pct,
           ifnull(max(c.total_complaints), 0) AS total_complaints
    FROM project_outcomes LEFT JOIN complaint_summary c USING (builder_key)
    WHERE registration_date IS NOT NULL AND builder_name IS NOT NULL
    GROUP BY builder_key
    HAVING total_projects >= 3
), rated AS (
    SELECT *,
           round(10000 * total_complaints / nullif(total_units, 0))::DECIMAL(16) * 0.01
               AS complaints_per_100_units
    FROM measured
)
SELECT *,
       ntile(4) OVER (ORDER BY avg_delay_days, builder_key)::INT AS delay_quartile,
       ntile(4) OVER (ORDER BY on_time_pct DESC, builder_key)::INT AS reliability_quartile,
       ntile(4) OVER (ORDER BY complaints_per_100_units, builder_key)::INT AS complaint_quartile,
       (delay_quartile + complaint_quartile + 1) // 2 AS risk_tier
FROM rated
