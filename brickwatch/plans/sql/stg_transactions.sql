-- Sales at a plausible unit price, with their quarter.
SELECT transaction_id, locality, district, registration_date,
       date_trunc('quarter', registration_date)::DATE AS registration_quarter,
       area_sqft, total_price_inr, price_per_sqft, property_type, _loaded_at
FROM property_registrations
WHERE price_per_sqft BETWEEN 500 AND 100000
