-- The ten scorecard rows with the longest mean delay.
-- uses: mart_builder_scorecard
SELECT row_number() OVER (ORDER BY avg_delay_months DESC, builder_key, builder_name, district)::INT
           AS delay_rank,
       builder_key, builder_name, district, total_projects, avg_delay_months
FROM mart_builder_scorecard
QUALIFY delay_rank <= 10
