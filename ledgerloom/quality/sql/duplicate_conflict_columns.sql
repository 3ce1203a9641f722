SELECT
    table_name,
    column_name,
    count(key_value) AS duplicate_keys,
    count(key_value) FILTER (versions > 1) AS conflicting_keys
FROM column_null_profile
LEFT JOIN repeated_key_versions USING (table_name, column_name)
WHERE table_name || '.' || column_name NOT IN (
    'customers.customer_id', 'accounts.account_id', 'transactions.transaction_id',
    'merchants.merchant_id', 'branches.branch_id', 'aml_alerts.alert_id'
)
GROUP BY ALL
