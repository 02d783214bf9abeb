-- Exact statistics of the pools. Deciles are whole numbers of thousandths of a rupee.
-- uses: trailing_price_pools
SELECT locality, benchmark_quarter,
       round(round(quantile_cont(mills, 0.5)) / 1000)::INT AS market_median_psf,
       round(sum(mills) / (1000 * count(*)))::INT AS market_avg_psf,
       round(round(quantile_cont(mills, 0.1)) / 1000)::INT AS market_p10_psf,
       round(round(quantile_cont(mills, 0.9)) / 1000)::INT AS market_p90_psf,
       count(*) AS comparable_txn_count
FROM (SELECT * EXCLUDE (prices), (unnest(prices) * 1000)::BIGINT AS mills FROM trailing_price_pools)
GROUP BY ALL
