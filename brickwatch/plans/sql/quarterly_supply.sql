-- Launches per locality, district and quarter.
-- uses: project_outcomes
SELECT locality, ifnull(district, 'Metro') AS district, launch_quarter AS report_quarter,
       sum(ifnull(approved_units, 0))::BIGINT AS units_approved,
       count(*) AS projects_launched
FROM project_outcomes
WHERE launch_quarter IS NOT NULL
GROUP BY 1, 2, 3
