-- Values outside the documented sets.
WITH undocumented(table_name, column_name, bad_value) AS (
    SELECT 'registered_projects', 'project_type', project_type
    FROM registered_projects WHERE project_type NOT IN ('residential', 'commercial', 'mixed')
    UNION ALL
    SELECT 'registered_projects', 'project_status', project_status
    FROM registered_projects
    WHERE project_status NOT IN ('completed', 'ongoing', 'new_launch', 'lapsed')
    UNION ALL
    SELECT 'builder_complaints', 'resolution_status', resolution_status
    FROM builder_complaints WHERE resolution_status NOT IN ('resolved', 'pending', 'dismissed')
)
SELECT *, count(*) AS occurrences FROM undocumented GROUP BY ALL
