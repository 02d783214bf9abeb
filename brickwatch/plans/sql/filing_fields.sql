-- Every non-blank field of every distinct filing line, read in each way that cleaning knows.
WITH fields AS (
    SELECT DISTINCT *,
           regexp_replace(raw, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS stripped
    FROM (
        SELECT 'projects' AS dataset, * EXCLUDE (received_at) FROM project_filings
        UNION ALL BY NAME
        SELECT 'complaints' AS dataset, * EXCLUDE (received_at) FROM complaint_filings
        UNION ALL BY NAME
        SELECT 'deeds' AS dataset, * EXCLUDE (received_at) FROM deed_filings
    ) UNPIVOT (raw FOR header IN (COLUMNS(* EXCLUDE (dataset, line_no))))
), parts AS (
    SELECT *,
           regexp_extract(
               translate(raw, '₹,', ''),
               '^[\pZ\t-\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\pZ\t-\r]*([Ll]?)[\pZ\t-\r]*$',
               ['digits', 'unit']) AS number
    FROM fields
    WHERE stripped <> ''
)
SELECT dataset, line_no, map(list(header), list({
    'raw': raw,
    'stripped': stripped,
    'name': array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(stripped, '\pL+|\PL+')], ''),
    'date': CASE
        WHEN stripped SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(stripped, '%Y-%m-%d')
        WHEN stripped SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(stripped, '%d-%m-%Y')
        WHEN stripped SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(stripped, '%d/%m/%Y')
    END::DATE,
    'number': if(number.unit = '' AND raw NOT LIKE '%₹%', try(number.digits::DECIMAL(38, 12)), NULL),
    'amount': try(number.digits::DECIMAL(30, 12)) * if(number.unit = '', 1, 100000)
})) AS field
FROM parts
GROUP BY dataset, line_no
