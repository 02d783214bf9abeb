-- The scorecard with readable tiers.
-- uses: mart_builder_scorecard
SELECT builder_name, district, total_projects, total_units, avg_delay_months, on_time_pct,
       complaints_per_100_units, risk_tier,
       ['Low', 'Medium', 'High', 'Critical'][risk_tier] AS risk_name
FROM mart_builder_scorecard
