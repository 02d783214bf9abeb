-- One typed row per filed complaint.
-- uses: filing_verdicts
SELECT record_id AS complaint_id,
       field['respondent_name'].name AS builder_name,
       field['subject'].raw AS project_name,
       field['nature_of_complaint'].raw AS complaint_category,
       field['date_of_filing'].date AS complaint_date,
       field['disposal_status'].raw AS resolution_status,
       if(field['days_taken'].raw LIKE '%,%', NULL, try(round(field['days_taken'].number)::INT))
           AS days_to_resolution
FROM filing_verdicts
WHERE dataset = 'complaints' AND reason IS NULL
