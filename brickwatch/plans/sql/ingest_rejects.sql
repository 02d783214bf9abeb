-- The lines that ingestion drops.
-- uses: filing_verdicts
SELECT dataset, line_no, record_id, reason, kept_line_no
FROM filing_verdicts
WHERE reason IS NOT NULL
