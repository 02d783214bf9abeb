-- Each project beside its builder's other projects that were delivered before its registration.
-- uses: project_outcomes
SELECT p.project_id, p.registration_date, p.is_delayed,
       ifnull(p.approved_units, 0) AS feat_approved_units,
       p.planned_duration_days AS feat_planned_duration_days,
       ifnull(round(sum(h.delay_days) / count(h.delay_days)), 0)::INT
           AS feat_builder_avg_delay_days,
       ifnull(round(1000 * ifnull(sum(h.is_delayed), 0) / nullif(count(h.project_id), 0)), 500)
           ::DECIMAL(17) * 0.1 AS feat_builder_delay_rate_pct,
       count(h.project_id) AS feat_builder_experience
FROM project_outcomes p
LEFT JOIN (
    FROM project_outcomes WHERE project_status = 'completed' AND registration_date IS NOT NULL
) h ON h.builder_key = p.builder_key
   AND h.project_id <> p.project_id
   AND h.actual_completion_date < p.registration_date
WHERE p.registration_date IS NOT NULL AND p.project_status IN ('ongoing', 'completed', 'new_launch')
GROUP BY 1, 2, 3, 4, 5
