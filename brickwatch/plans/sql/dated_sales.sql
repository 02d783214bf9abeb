-- Dated sales under their trimmed locality.
SELECT * REPLACE (trim(locality, ' ') AS locality)
FROM property_registrations
WHERE registration_date IS NOT NULL
