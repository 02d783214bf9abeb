-- Each date field of each line and how it was read.
-- uses: filing_lines
SELECT DISTINCT dataset, line_no, field_name, field[header].date AS parsed_date,
       CASE WHEN parsed_date IS NOT NULL THEN 'parsed'
            WHEN field[header].raw IS NULL THEN 'missing'
            ELSE 'unreadable' END AS outcome
FROM filing_lines
JOIN (VALUES
    ('projects', 'date_of_registration', 'registration_date'),
    ('projects', 'proposed_date_of_completion', 'expected_completion_date'),
    ('projects', 'actual_date_of_completion', 'actual_completion_date'),
    ('complaints', 'date_of_filing', 'complaint_date'),
    ('deeds', 'doc_date', 'registration_date')
) dates(dataset, header, field_name) USING (dataset)
