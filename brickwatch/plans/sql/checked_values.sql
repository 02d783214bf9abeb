-- Every value that a declared check looks at, and whether its column is a key.
-- uses: stg_projects, stg_builders, stg_complaints, stg_transactions
-- uses: mart_builder_scorecard, mart_supply_demand, mart_price_fairness, mart_delay_features
SELECT 'registered_projects' AS table_name, 'project_id' AS column_name, true AS is_key,
       project_id AS key_value
FROM registered_projects
UNION ALL SELECT 'registered_projects', 'builder_name', false, builder_name FROM registered_projects
UNION ALL SELECT 'registered_projects', 'registration_date', false, registration_date::VARCHAR
FROM registered_projects
UNION ALL SELECT 'builder_complaints', 'complaint_id', true, complaint_id FROM builder_complaints
UNION ALL SELECT 'property_registrations', 'transaction_id', false, transaction_id
FROM property_registrations
UNION ALL SELECT 'stg_projects', 'project_id', true, project_id FROM stg_projects
UNION ALL SELECT 'stg_projects', 'builder_name_raw', false, builder_name_raw FROM stg_projects
UNION ALL SELECT 'stg_projects', 'registration_date', false, registration_date::VARCHAR
FROM stg_projects
UNION ALL SELECT 'stg_builders', 'builder_id', true, builder_id::VARCHAR FROM stg_builders
UNION ALL SELECT 'stg_builders', 'builder_key', true, builder_key FROM stg_builders
UNION ALL SELECT 'stg_complaints', 'complaint_id', true, complaint_id FROM stg_complaints
UNION ALL SELECT 'stg_transactions', 'transaction_id', true, transaction_id FROM stg_transactions
UNION ALL SELECT 'stg_transactions', 'price_per_sqft', false, price_per_sqft::VARCHAR
FROM stg_transactions
UNION ALL SELECT 'mart_builder_scorecard', 'builder_key', true, builder_key
FROM mart_builder_scorecard
UNION ALL SELECT 'mart_supply_demand', 'locality', false, locality FROM mart_supply_demand
UNION ALL SELECT 'mart_supply_demand', 'report_quarter', false, report_quarter::VARCHAR
FROM mart_supply_demand
UNION ALL SELECT 'mart_price_fairness', 'project_id', true, project_id FROM mart_price_fairness
UNION ALL SELECT 'mart_price_fairness', 'market_median_per_sqft', false,
                 market_median_per_sqft::VARCHAR
FROM mart_price_fairness
UNION ALL SELECT 'mart_delay_features', 'project_id', true, project_id FROM mart_delay_features
