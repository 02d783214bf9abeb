-- Every filing line with the reason for dropping it, which is null for a kept line.
-- uses: filing_lines, parse_deed_amounts
WITH examined AS (
    SELECT l.*,
           coalesce(field['project_registration_no'], field['case_no'], field['document_no']).stripped
               AS record_id,
           CASE WHEN NOT is_valid AND (area_sqft > 0) IS NOT TRUE THEN 'bad_area'
                WHEN NOT is_valid AND (total_price_inr > 0) IS NOT TRUE THEN 'bad_total'
                WHEN NOT is_valid THEN 'price_out_of_range'
                WHEN record_id IS NULL OR dataset = 'projects' AND record_id = 'nan'
                    THEN 'missing_id' END AS defect
    FROM filing_lines l
    LEFT JOIN (SELECT 'deeds' AS dataset, * FROM parse_deed_amounts) USING (dataset, line_no)
)
SELECT *,
       ifnull(defect, if(row_number() OVER claims > 1, 'repeated_id', NULL)) AS reason,
       if(defect IS NULL, first(line_no) OVER claims, NULL) AS kept_line_no
FROM examined
WINDOW claims AS (PARTITION BY dataset, record_id, defect ORDER BY line_no)
