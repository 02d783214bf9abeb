-- The overview page's measures per district.
-- uses: mart_builder_scorecard, mart_supply_demand, mart_price_fairness
SELECT district,
       count(project_id) AS total_projects,
       count(DISTINCT builder_key) AS total_builders,
       ifnull(sum(units_sold), 0)::BIGINT AS total_transactions,
       avg(avg_delay_days) AS avg_delay_days
FROM (
    SELECT district, project_id FROM mart_price_fairness
    UNION ALL BY NAME SELECT district, builder_key, avg_delay_days FROM mart_builder_scorecard
    UNION ALL BY NAME SELECT district, units_sold FROM mart_supply_demand
)
GROUP BY district
