-- Failures of the declared checks, for tables that have rows.
-- uses: checked_values, mart_builder_scorecard
WITH counted AS (
    SELECT *, count(*) AS occurrences FROM checked_values GROUP BY ALL
), results(table_name, column_name, check_name, failures) AS (
    SELECT table_name, column_name, 'not_null', sum(if(key_value IS NULL, occurrences, 0))::BIGINT
    FROM counted GROUP BY 1, 2
    UNION ALL
    SELECT table_name, column_name, 'unique', count(key_value) FILTER (occurrences > 1)
    FROM counted WHERE is_key GROUP BY 1, 2
    UNION ALL
    SELECT 'mart_builder_scorecard', 'risk_tier', 'accepted_values', count(DISTINCT risk_tier)
    FROM mart_builder_scorecard WHERE risk_tier NOT BETWEEN 1 AND 4
)
SELECT *, failures = 0 AS passed FROM results
