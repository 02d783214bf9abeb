-- Each complaint with the one project of its builder and project name, or why there is none.
SELECT c.complaint_id,
       if(count(p.project_id) = 1, min(p.project_id), NULL) AS project_id,
       if(count(p.project_id) = 1, min(p.district), NULL) AS district,
       count(p.project_id) AS candidate_projects,
       CASE
           WHEN candidate_projects = 1 THEN 'linked'
           WHEN candidate_projects > 1 THEN 'ambiguous'
           WHEN lower(trim(min(c.builder_name), ' '))
               IN (SELECT lower(trim(builder_name, ' ')) FROM registered_projects)
               THEN 'unknown_project'
           ELSE 'unknown_builder'
       END AS link_status
FROM builder_complaints AS c
LEFT JOIN registered_projects AS p
    ON lower(trim(p.builder_name, ' ')) = lower(trim(c.builder_name, ' '))
    AND lower(trim(p.project_name, ' ')) = lower(trim(c.project_name, ' '))
GROUP BY c.complaint_id
