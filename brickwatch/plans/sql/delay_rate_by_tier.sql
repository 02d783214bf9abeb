-- The delay rate per builder risk tier and overall.
-- uses: mart_delay_features
SELECT feat_builder_risk_tier AS risk_tier,
       count(is_delayed) AS labelled_rows,
       count(*) FILTER (is_delayed IS NULL) AS active_rows,
       count(*) FILTER (is_delayed = 1) AS delayed_rows,
       100 * avg(is_delayed) AS delay_rate_pct
FROM mart_delay_features
GROUP BY ROLLUP (feat_builder_risk_tier)
