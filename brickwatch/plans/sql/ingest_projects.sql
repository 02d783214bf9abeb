-- One typed row per filed project.
-- uses: filing_verdicts, normalize_filing_text
SELECT record_id AS project_id, project_name, builder_name, district, locality,
       field['type_of_project'].raw AS project_type,
       ifnull(try(trunc(field['total_no_of_units'].number)::INT), 0) AS approved_units,
       field['date_of_registration'].date AS registration_date,
       field['proposed_date_of_completion'].date AS expected_completion_date,
       field['actual_date_of_completion'].date AS actual_completion_date,
       project_status, field['area'].raw AS area, field['remarks'].raw AS remarks
FROM filing_verdicts JOIN normalize_filing_text USING (line_no)
WHERE dataset = 'projects' AND reason IS NULL
