-- Lines read and rows loaded per data set.
-- uses: filing_verdicts
SELECT dataset, file_name, count(line_no) AS rows_read,
       count(line_no) FILTER (reason IS NULL) AS rows_loaded
FROM (VALUES
    ('projects', 'projects.csv'), ('complaints', 'complaints.csv'), ('deeds', 'transactions.csv')
) files(dataset, file_name)
LEFT JOIN filing_verdicts USING (dataset)
GROUP BY ALL
