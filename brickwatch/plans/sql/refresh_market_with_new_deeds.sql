-- The market mart after the filed deeds have been added.
-- uses: enlarged_sales AS property_registrations, mart_supply_demand
SELECT * FROM mart_supply_demand
