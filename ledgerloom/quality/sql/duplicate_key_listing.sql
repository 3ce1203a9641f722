SELECT table_name, key_value, count(*) AS record_count
FROM source_keys
GROUP BY ALL
HAVING record_count > 1
