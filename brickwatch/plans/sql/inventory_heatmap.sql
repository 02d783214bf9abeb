-- Mean inventory and its band per locality and quarter.
-- uses: mart_supply_demand
SELECT locality, report_quarter,
       sum(months_of_inventory) / count(months_of_inventory) AS avg_inventory_months,
       CASE WHEN avg_inventory_months > 18 THEN 'Oversupplied'
            WHEN avg_inventory_months > 12 THEN 'Watch'
            WHEN avg_inventory_months > 6 THEN 'Healthy'
            WHEN avg_inventory_months IS NOT NULL THEN 'Undersupplied' END AS band
FROM mart_supply_demand
GROUP BY locality, report_quarter
