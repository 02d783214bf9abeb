-- Dated projects with their builder key.
SELECT project_id, project_name,
       builder_name AS builder_name_raw,
       lower(trim(builder_name, ' ')) AS builder_key,
       district, locality, project_type,
       ifnull(approved_units, 0) AS approved_units,
       registration_date, expected_completion_date, actual_completion_date,
       project_status, _loaded_at
FROM registered_projects
WHERE registration_date IS NOT NULL
