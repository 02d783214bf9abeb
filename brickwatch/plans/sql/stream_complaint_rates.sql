-- Complaint counts and rate per builder key.
-- uses: stg_projects, stg_complaints
SELECT builder_key,
       count(*) AS total_complaints,
       count(*) FILTER (resolution_status = 'pending') AS pending_complaints,
       max(complaint_date) AS latest_complaint_date,
       ifnull(max(units), 0)::BIGINT AS total_units,
       round(10000 * total_complaints / nullif(total_units, 0))::DECIMAL(16) * 0.01
           AS complaints_per_100_units
FROM stg_complaints
LEFT JOIN (SELECT builder_key, sum(approved_units) AS units FROM stg_projects GROUP BY ALL)
    USING (builder_key)
GROUP BY builder_key
