-- The feature mart of the filings alone.
-- uses: filed_projects AS registered_projects, filed_complaints AS builder_complaints
-- uses: filed_sales AS property_registrations, mart_delay_features
SELECT * FROM mart_delay_features
