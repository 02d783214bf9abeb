-- The sorted unit prices of each locality's trailing year, where there are at least ten.
-- uses: stg_transactions, quarter_spine
SELECT locality, benchmark_quarter, list_sort(list(price_per_sqft)) AS prices
FROM stg_transactions
JOIN quarter_spine ON date_diff('quarter', registration_quarter, benchmark_quarter) BETWEEN 0 AND 3
GROUP BY ALL
HAVING count(*) >= 10
