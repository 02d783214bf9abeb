-- The loaded projects with the filed ones laid over them.
-- uses: ingest_projects
WITH filed AS (
    SELECT * EXCLUDE (area, remarks) FROM ingest_projects
), loaded AS (
    SELECT * EXCLUDE (launch_price_psf, _loaded_at) FROM registered_projects
), changed AS (
    FROM filed EXCEPT FROM loaded
)
SELECT c.*, launch_price_psf, if(p.project_id IS NULL, 'inserted', 'updated') AS change_type
FROM changed c LEFT JOIN registered_projects p ON p.project_id = c.project_id
UNION ALL
SELECT * EXCLUDE (_loaded_at), 'unchanged'
FROM registered_projects ANTI JOIN changed USING (project_id)
