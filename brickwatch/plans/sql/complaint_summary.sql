-- Complaints per builder key. Here and elsewhere, rounding one quotient of two whole numbers is
-- exact, because a double holds every half.
-- uses: stg_complaints
SELECT builder_key,
       count(*) AS total_complaints,
       count(*) FILTER (resolution_status = 'pending') AS pending_complaints,
       round(sum(days_to_resolution) / count(days_to_resolution))::INT AS avg_resolution_days
FROM stg_complaints
GROUP BY ALL
