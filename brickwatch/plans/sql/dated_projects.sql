-- Dated projects under their trimmed locality.
SELECT * REPLACE (trim(locality, ' ') AS locality)
FROM registered_projects
WHERE registration_date IS NOT NULL
