-- Quoted launch prices against the trailing benchmark.
-- uses: project_outcomes, trailing_price_benchmark
SELECT project_id, project_name,
       trim(builder_name, ' ') AS builder_name, trim(p.locality, ' ') AS locality,
       district, launch_quarter, approved_units, project_status, expected_completion_date,
       b.* EXCLUDE (locality, benchmark_quarter),
       launch_price_psf,
       round((1000 * (launch_price_psf - market_median_psf))::BIGINT / market_median_psf)
           ::DECIMAL(17) * 0.1 AS premium_over_market_pct,
       CASE WHEN launch_price_psf IS NULL THEN 'benchmark_only'
            WHEN launch_price_psf > 1.2 * market_median_psf THEN 'overpriced'
            WHEN launch_price_psf > 1.1 * market_median_psf THEN 'premium'
            WHEN launch_price_psf >= 0.9 * market_median_psf THEN 'fair_value'
            ELSE 'below_market' END AS price_classification
FROM project_outcomes p
LEFT JOIN trailing_price_benchmark b
    ON b.locality = trim(p.locality, ' ') AND benchmark_quarter = launch_quarter
WHERE launch_quarter IS NOT NULL AND project_status IN ('ongoing', 'new_launch')
