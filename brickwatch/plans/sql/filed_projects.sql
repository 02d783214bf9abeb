-- The filed projects in the shape of the loaded table.
-- uses: ingest_projects
SELECT *, NULL AS _loaded_at FROM ingest_projects
