-- Registrations per month and quarter, with least-squares lines.
-- uses: mart_price_fairness
WITH counts AS (
    SELECT grain, date_trunc(grain, registration_date)::DATE AS period_start,
           date_diff(grain, DATE '2000-01-01', period_start) AS period_no,
           count(*) AS project_count
    FROM (SELECT registration_date, unnest(['month', 'quarter']) AS grain FROM mart_price_fairness)
    GROUP BY 1, 2
), fitted AS (
    SELECT grain, regr_intercept(project_count, period_no) AS intercept,
           regr_slope(project_count, period_no) AS trend_slope
    FROM counts
    GROUP BY grain
    HAVING count(*) > 1
)
SELECT grain, period_start, project_count,
       intercept + trend_slope * period_no AS trend_value, trend_slope
FROM counts LEFT JOIN fitted USING (grain)
