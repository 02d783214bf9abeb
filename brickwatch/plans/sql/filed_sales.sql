-- The filed deeds in the shape of the loaded table.
-- uses: ingest_deeds
SELECT *, NULL AS _loaded_at FROM ingest_deeds
