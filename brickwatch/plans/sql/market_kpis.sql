-- The market page's measures per district.
-- uses: mart_supply_demand
SELECT district,
       avg(months_of_inventory) AS total_inventory_months,
       avg(absorption_rate_pct) AS avg_absorption_rate,
       count(DISTINCT locality) FILTER (oversupply_flag) AS oversupplied_localities,
       sum(units_approved)::BIGINT AS total_supply,
       sum(units_sold)::BIGINT AS total_demand,
       if(total_demand = 0, 0, total_supply / total_demand) AS supply_demand_ratio
FROM mart_supply_demand
GROUP BY district
