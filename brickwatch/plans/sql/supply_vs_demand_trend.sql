-- Units approved and sold per quarter, everywhere and where supply ever ran too high.
-- uses: mart_supply_demand
SELECT selection, report_quarter,
       sum(units_approved)::BIGINT AS units_approved, sum(units_sold)::BIGINT AS units_sold
FROM (
    SELECT 'all' AS selection, * FROM mart_supply_demand
    UNION ALL
    SELECT 'oversupplied', * FROM mart_supply_demand
    WHERE locality IN (SELECT locality FROM mart_supply_demand WHERE oversupply_flag)
)
GROUP BY ALL
