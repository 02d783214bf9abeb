-- Placeholder market signals for each locality with sales.
SELECT locality,
       if(count(transaction_id) > 0, 12, 18)::DECIMAL(18, 1) AS months_of_inventory,
       50::DECIMAL(18, 1) AS absorption_rate_pct,
       false AS oversupply_flag
FROM property_registrations
GROUP BY locality
