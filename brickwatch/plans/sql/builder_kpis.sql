-- The builder page's measures per district.
-- uses: mart_builder_scorecard
SELECT district,
       avg(avg_delay_months) AS avg_delay_months,
       avg(on_time_pct) AS avg_on_time_pct,
       avg(complaints_per_100_units) AS avg_complaint_rate,
       count(*) FILTER (risk_tier = 4) AS critical_builders,
       count(*) FILTER (risk_tier >= 3) AS high_risk_builders
FROM mart_builder_scorecard
GROUP BY district
