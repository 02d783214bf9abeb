-- The filed complaints in the shape of the loaded table.
-- uses: ingest_complaints
SELECT *, NULL AS _loaded_at FROM ingest_complaints
