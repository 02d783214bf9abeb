-- Unit-price statistics per locality and quarter, with the mean of the last four medians.
-- uses: stg_transactions
SELECT *,
       sum(round(median_price * 1000)) OVER recent / (1000 * count(*) OVER recent)
           AS trailing_4q_median,
       sum(transaction_count) OVER recent::BIGINT AS trailing_4q_txn_count
FROM (
    SELECT locality, registration_quarter,
           count(*) AS transaction_count,
           median((price_per_sqft * 100)::BIGINT) / 100 AS median_price,
           avg(price_per_sqft) AS avg_price,
           min(price_per_sqft) AS min_price,
           max(price_per_sqft) AS max_price
    FROM stg_transactions
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY locality ORDER BY registration_quarter ROWS 3 PRECEDING)
