-- Scorecard rows per district and risk tier.
-- uses: mart_builder_scorecard
SELECT district,
       count(*) FILTER (risk_tier = 1) AS low_builders,
       count(*) FILTER (risk_tier = 2) AS medium_builders,
       count(*) FILTER (risk_tier = 3) AS high_builders,
       count(*) FILTER (risk_tier = 4) AS critical_builders
FROM mart_builder_scorecard
GROUP BY district
