-- Supply beside demand.
-- uses: quarterly_supply, quarterly_demand
SELECT locality, ifnull(district, 'Metro') AS district, report_quarter,
       ifnull(COLUMNS('^(units_|projects_|median_|total_).*'), 0) AS '\0'
FROM quarterly_supply FULL JOIN quarterly_demand USING (locality, report_quarter)
