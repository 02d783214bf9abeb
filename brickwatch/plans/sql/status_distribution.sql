-- Priced projects per status.
-- uses: mart_price_fairness
SELECT project_status, count(*) AS project_count,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM mart_price_fairness
GROUP BY project_status
