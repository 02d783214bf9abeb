-- Every builder name in one of four tiers by mean delay.
-- uses: project_outcomes
SELECT *, ntile(4) OVER (ORDER BY mean_delay_days, builder_key, builder_name)::INT AS delay_tier
FROM (
    SELECT builder_name, builder_key, sum(delay_days) / count(delay_days) AS mean_delay_days
    FROM project_outcomes
    GROUP BY ALL
)
