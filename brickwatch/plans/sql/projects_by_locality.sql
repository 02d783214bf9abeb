-- Priced projects per locality.
-- uses: mart_price_fairness
SELECT locality, count(*) AS project_count FROM mart_price_fairness GROUP BY locality
