-- Rolling absorption and inventory over each locality's last four rows.
-- uses: market_panel
SELECT *,
       sum(units_approved) OVER recent::BIGINT AS rolling_4q_supply,
       sum(units_sold) OVER recent::BIGINT AS rolling_4q_demand,
       lag(units_sold) OVER recent AS prev_q_units_sold,
       round(1000 * rolling_4q_demand / nullif(rolling_4q_supply, 0))::DECIMAL(17) * 0.1
           AS absorption_rate_pct,
       round(40 * rolling_4q_supply / nullif(rolling_4q_demand, 0))::DECIMAL(17) * 0.1
           AS months_of_inventory,
       round(1000 * (units_sold - prev_q_units_sold) / nullif(prev_q_units_sold, 0))
           ::DECIMAL(17) * 0.1 AS qoq_demand_growth_pct,
       (months_of_inventory > 18) IS TRUE AS oversupply_flag
FROM market_panel
WINDOW recent AS (
    PARTITION BY locality ORDER BY report_quarter, district, projects_launched ROWS 3 PRECEDING
)
