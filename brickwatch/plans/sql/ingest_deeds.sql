-- One typed row per filed deed.
-- uses: stream_ingest_deeds
SELECT * EXCLUDE (line_no) FROM stream_ingest_deeds
