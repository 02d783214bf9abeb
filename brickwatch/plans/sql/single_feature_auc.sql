-- Each feature's ROC area, from the rank sum of the delayed rows, for a mart that has rows.
-- uses: mart_delay_features
WITH stacked AS (
    FROM (SELECT is_delayed, COLUMNS('^feat_.*')::DOUBLE AS '\0' FROM mart_delay_features)
    UNPIVOT INCLUDE NULLS (score FOR feature_name IN (COLUMNS('^feat_')))
), ranked AS (
    SELECT feature_name, if(score IS NULL, NULL, is_delayed) AS label,
           rank() OVER (PARTITION BY feature_name, is_delayed IS NULL ORDER BY score)
               + (count(*) OVER (PARTITION BY feature_name, is_delayed IS NULL, score) - 1) / 2
               AS mid_rank
    FROM stacked
)
SELECT feature_name,
       count(*) FILTER (label = 1) AS delayed_rows,
       count(*) FILTER (label = 0) AS on_time_rows,
       (sum(mid_rank * label) - delayed_rows * (delayed_rows + 1) / 2)
           / nullif(delayed_rows * on_time_rows, 0) AS roc_auc
FROM ranked
GROUP BY feature_name
