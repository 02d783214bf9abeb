-- Every quarter from the earliest sale through the reporting date.
SELECT unnest(generate_series(first, greatest(first, DATE '2025-12-31'), INTERVAL 3 MONTH))::DATE
           AS benchmark_quarter
FROM (SELECT date_trunc('quarter', min(registration_date)) AS first FROM property_registrations)
