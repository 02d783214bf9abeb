-- Sales per locality and quarter. The median is taken in paise, where it is exact.
-- uses: stg_transactions
SELECT locality, registration_quarter AS report_quarter,
       count(*) AS units_sold,
       round(median((price_per_sqft * 100)::BIGINT) / 100)::INT AS median_price_per_sqft,
       ifnull(sum(total_price_inr), 0)::DECIMAL(26, 2) AS total_transaction_value_inr
FROM stg_transactions
GROUP BY ALL
