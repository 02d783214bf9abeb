-- Standard names and statuses of each project line.
-- uses: filing_lines
SELECT line_no,
       field['name_of_project'].name AS project_name,
       field['promoter_name'].name AS builder_name,
       field['dist'].name AS district,
       field['mandal'].name AS locality,
       CASE WHEN regexp_matches(status, 'complet') THEN 'completed'
            WHEN regexp_matches(status, 'ongoing|progress|active|under') THEN 'ongoing'
            WHEN regexp_matches(status, 'lapse|cancel|revoke') THEN 'lapsed'
            WHEN regexp_matches(status, 'new|launch|register') THEN 'new_launch'
            ELSE status END AS project_status
FROM (SELECT *, lower(field['current_status'].raw) AS status FROM filing_lines)
WHERE dataset = 'projects'
