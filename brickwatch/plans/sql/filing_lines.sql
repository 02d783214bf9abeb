-- Every filing line, copies included, with its fields.
-- uses: filing_fields
SELECT * FROM (
    SELECT 'projects' AS dataset, line_no FROM project_filings
    UNION ALL SELECT 'complaints', line_no FROM complaint_filings
    UNION ALL SELECT 'deeds', line_no FROM deed_filings
) LEFT JOIN filing_fields USING (dataset, line_no)
