-- Each locality's newest row of the market mart.
-- uses: mart_supply_demand
SELECT locality, district, report_quarter, months_of_inventory, absorption_rate_pct, oversupply_flag
FROM mart_supply_demand
QUALIFY 1 = row_number() OVER (
    PARTITION BY locality ORDER BY report_quarter DESC NULLS FIRST, district, projects_launched
)
