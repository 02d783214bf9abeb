-- Supply and demand for every calendar quarter of a locality's active span.
-- uses: market_panel
WITH active AS (
    SELECT locality, report_quarter, sum(units_approved) AS approved, max(units_sold) AS sold
    FROM market_panel
    WHERE locality IS NOT NULL AND report_quarter IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT locality,
           unnest(generate_series(min(report_quarter), max(report_quarter), INTERVAL 3 MONTH))::DATE
               AS report_quarter
    FROM active
    GROUP BY locality
), filled AS (
    SELECT locality, report_quarter,
           ifnull(approved, 0)::BIGINT AS units_approved, ifnull(sold, 0) AS units_sold
    FROM calendar LEFT JOIN active USING (locality, report_quarter)
)
SELECT *,
       sum(units_approved) OVER recent::BIGINT AS rolling_4q_supply,
       sum(units_sold) OVER recent::BIGINT AS rolling_4q_demand,
       round(1000 * rolling_4q_demand / nullif(rolling_4q_supply, 0))::DECIMAL(17) * 0.1
           AS absorption_rate_pct,
       round(120 * rolling_4q_supply / nullif(rolling_4q_demand, 0))::DECIMAL(17) * 0.1
           AS months_of_inventory,
       round(1000 * (units_sold - lag(units_sold) OVER recent)
             / nullif(lag(units_sold) OVER recent, 0))::DECIMAL(17) * 0.1 AS qoq_demand_growth_pct,
       (months_of_inventory > 18) IS TRUE AS oversupply_flag
FROM filled
WINDOW recent AS (PARTITION BY locality ORDER BY report_quarter ROWS 3 PRECEDING)
