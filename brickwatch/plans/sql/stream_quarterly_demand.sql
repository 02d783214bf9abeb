-- Sales counts, value and price levels per locality and quarter.
-- uses: stg_transactions
SELECT locality, registration_quarter,
       count(*) AS units_sold,
       ifnull(sum(total_price_inr), 0)::DECIMAL(26, 2) AS total_transaction_value_inr,
       avg(price_per_sqft) AS avg_price,
       min(price_per_sqft) AS min_price,
       max(price_per_sqft) AS max_price
FROM stg_transactions
GROUP BY ALL
