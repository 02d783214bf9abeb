-- Overpriced launches among those that can be compared, per launch year.
-- uses: report_price_fairness
SELECT year(launch_quarter)::INT AS launch_year,
       count(*) AS active_launches,
       count(launch_price_psf + market_median_psf) AS compared_launches,
       count(*) FILTER (launch_price_psf > 1.2 * market_median_psf) AS overpriced_launches,
       round(1000 * overpriced_launches / nullif(compared_launches, 0))::DECIMAL(17) * 0.1
           AS overpriced_pct
FROM report_price_fairness
GROUP BY 1
