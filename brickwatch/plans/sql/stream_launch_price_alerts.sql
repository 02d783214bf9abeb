-- The overpriced launches.
-- uses: report_price_fairness
SELECT project_id, builder_name, locality, launch_quarter, launch_price_psf, market_median_psf,
       comparable_txn_count, premium_over_market_pct
FROM report_price_fairness
WHERE price_classification = 'overpriced'
