-- The rows of each staging view and mart.
-- uses: stg_projects, stg_builders, stg_complaints, stg_transactions
-- uses: mart_builder_scorecard, mart_supply_demand, mart_price_fairness, mart_delay_features
SELECT * FROM (VALUES
    ('stg_projects', 'staging', (SELECT count(*) FROM stg_projects)),
    ('stg_builders', 'staging', (SELECT count(*) FROM stg_builders)),
    ('stg_complaints', 'staging', (SELECT count(*) FROM stg_complaints)),
    ('stg_transactions', 'staging', (SELECT count(*) FROM stg_transactions)),
    ('mart_builder_scorecard', 'marts', (SELECT count(*) FROM mart_builder_scorecard)),
    ('mart_supply_demand', 'marts', (SELECT count(*) FROM mart_supply_demand)),
    ('mart_price_fairness', 'marts', (SELECT count(*) FROM mart_price_fairness)),
    ('mart_delay_features', 'marts', (SELECT count(*) FROM mart_delay_features))
) counts(table_name, layer, row_count)
