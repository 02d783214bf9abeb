-- One typed row per filed deed, with the line that it comes from.
-- uses: filing_verdicts, parse_deed_amounts
SELECT record_id AS transaction_id,
       field['village_locality'].name AS locality,
       field['district_name'].raw AS district,
       field['doc_date'].date AS registration_date,
       area_sqft, total_price_inr, try(price_per_sqft::DECIMAL(10, 2)) AS price_per_sqft,
       field['property_nature'].raw AS property_type,
       line_no
FROM filing_verdicts JOIN parse_deed_amounts USING (line_no)
WHERE dataset = 'deeds' AND reason IS NULL
