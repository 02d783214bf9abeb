-- Complaints against approved units per builder key.
-- uses: project_outcomes, complaint_summary
SELECT builder_key,
       total_complaints AS complaint_count,
       count(project_id) AS project_count,
       ifnull(sum(approved_units), 0)::BIGINT AS total_units,
       round(10000 * project_count / nullif(total_units, 0))::DECIMAL(16) * 0.01 AS paired_rate,
       round(10000 * complaint_count / nullif(total_units, 0))::DECIMAL(16) * 0.01 AS true_rate
FROM complaint_summary LEFT JOIN project_outcomes USING (builder_key)
GROUP BY 1, 2
