-- The delay page's measures per district.
-- uses: mart_delay_features
SELECT district,
       count(*) FILTER (is_delayed = 1) AS delayed_projects,
       100 * avg(ifnull(is_delayed, 0)) AS delay_rate,
       avg(feat_builder_experience) AS avg_builder_experience,
       avg(feat_planned_duration_days) AS avg_planned_duration
FROM mart_delay_features
GROUP BY district
