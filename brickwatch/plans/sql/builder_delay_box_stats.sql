-- Box plots of the builder's mean past delay by outcome.
-- uses: mart_delay_features
WITH placed AS (
    SELECT is_delayed, feat_builder_avg_delay_days AS days,
           quantile_cont(feat_builder_avg_delay_days, [0.25, 0.5, 0.75])
               OVER (PARTITION BY is_delayed) AS q,
           days BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM mart_delay_features
    WHERE is_delayed IS NOT NULL
)
SELECT is_delayed, count(*) AS row_count, q[1] AS q1, q[2] AS median_value, q[3] AS q3,
       least(min(days) FILTER (inside), q[1]) AS whisker_low,
       greatest(max(days) FILTER (inside), q[3]) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM placed
GROUP BY is_delayed, q
