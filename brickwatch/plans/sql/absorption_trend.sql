-- Mean absorption per locality and quarter.
-- uses: mart_supply_demand
SELECT locality, report_quarter, avg(absorption_rate_pct) AS avg_absorption_pct
FROM mart_supply_demand
GROUP BY ALL
