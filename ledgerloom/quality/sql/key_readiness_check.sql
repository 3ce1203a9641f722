SELECT
    name AS table_name,
    count(k.table_name) AS total_rows,
    count(DISTINCT key_value) AS unique_keys,
    total_rows - count(key_value) AS null_keys,
    total_rows - unique_keys AS duplicate_records
FROM unnest(['customers', 'accounts', 'transactions', 'merchants', 'branches', 'aml_alerts']) AS sources (name)
LEFT JOIN source_keys AS k ON k.table_name = name
GROUP BY name
