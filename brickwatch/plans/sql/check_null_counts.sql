-- Nulls in every column of the loaded tables.
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'registered_projects' AS table_name, count(*) AS row_count, count(COLUMNS('.*')) AS '\0'
    FROM registered_projects
    UNION ALL BY NAME
    SELECT 'builder_complaints' AS table_name, count(*) AS row_count, count(COLUMNS('.*')) AS '\0'
    FROM builder_complaints
    UNION ALL BY NAME
    SELECT 'property_registrations' AS table_name, count(*) AS row_count,
           count(COLUMNS('.*')) AS '\0'
    FROM property_registrations
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
