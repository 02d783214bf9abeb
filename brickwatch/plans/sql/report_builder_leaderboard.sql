-- The delivery record, ranked and labeled.
-- uses: builder_delivery_stats
SELECT rank() OVER (ORDER BY s.avg_delay_days) AS overall_rank,
       builder_name, district, total_projects, total_units, completed_projects,
       ifnull(s.avg_delay_days::VARCHAR, 'N/A') AS avg_delay_days,
       ifnull(s.avg_delay_months::VARCHAR, 'N/A') AS avg_delay_months,
       on_time_count,
       ifnull(s.on_time_pct::VARCHAR, 'N/A') AS on_time_pct,
       total_complaints, complaints_per_100_units,
       ntile(4) OVER (ORDER BY s.avg_delay_days, tie)::INT AS delay_quartile,
       ntile(4) OVER (ORDER BY s.on_time_pct DESC, tie)::INT AS reliability_quartile,
       ntile(4) OVER (ORDER BY complaints_per_100_units, tie)::INT AS complaint_quartile,
       (delay_quartile + complaint_quartile + 1) // 2 AS risk_tier,
       ['Low Risk', 'Moderate', 'High Risk', 'Very High Risk'][risk_tier] AS risk_label
FROM (
    SELECT *, row_number() OVER (ORDER BY builder_key, builder_name, district) AS tie
    FROM builder_delivery_stats
) s
