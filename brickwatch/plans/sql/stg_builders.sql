-- Each spelling of a builder in each district, numbered.
-- uses: stg_projects
SELECT row_number() OVER (ORDER BY builder_key, builder_name_raw, district) AS builder_id,
       builder_key, builder_name_raw AS builder_name, district
FROM stg_projects
GROUP BY builder_key, builder_name_raw, district
