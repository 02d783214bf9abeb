-- Key values that occur more than once.
-- uses: checked_values
SELECT table_name, column_name, key_value, count(*) AS occurrences
FROM checked_values
WHERE is_key AND key_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
