-- Area, total and unit price of each deed line. The price is rounded in paise, half to even.
-- uses: filing_lines
SELECT DISTINCT line_no,
       try(round(field['extent_sqft'].amount, 2)::DECIMAL(12, 2)) AS area_sqft,
       try(round(field['consideration_amount'].amount, 2)::DECIMAL(16, 2)) AS total_price_inr,
       (round_even((total_price_inr::DECIMAL(38, 2) * 10000)::HUGEINT
                   / nullif(area_sqft * 100, 0)::BIGINT, 0)::DECIMAL(30) * 0.01)::DECIMAL(20, 2)
           AS price_per_sqft,
       (area_sqft > 0 AND total_price_inr > 0 AND price_per_sqft BETWEEN 500 AND 100000) IS TRUE
           AS is_valid
FROM filing_lines
WHERE dataset = 'deeds'
