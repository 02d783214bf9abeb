-- The loaded sales and the filed deeds with new ids.
-- uses: ingest_deeds
SELECT * FROM property_registrations
UNION ALL BY NAME
SELECT * FROM ingest_deeds ANTI JOIN property_registrations USING (transaction_id)
