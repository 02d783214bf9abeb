-- Rows of the feature mart with and without an outcome.
-- uses: delay_rate_by_tier
SELECT * EXCLUDE (risk_tier) FROM delay_rate_by_tier WHERE risk_tier IS NULL
