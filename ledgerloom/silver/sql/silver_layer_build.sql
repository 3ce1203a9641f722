SELECT
    table_name,
    source.total_rows AS source_records,
    stored.total_rows,
    stored.unique_keys,
    source.total_rows - stored.total_rows AS records_removed
FROM (
    SELECT 'customers', count(*), count(DISTINCT customer_id) FROM silver_customers
    UNION ALL SELECT 'accounts', count(*), count(DISTINCT account_id) FROM silver_accounts
    UNION ALL SELECT 'transactions', count(*), count(DISTINCT transaction_id) FROM silver_transactions
    UNION ALL SELECT 'merchants', count(*), count(DISTINCT merchant_id) FROM silver_merchants
    UNION ALL SELECT 'branches', count(*), count(DISTINCT branch_id) FROM silver_branches
    UNION ALL SELECT 'aml_alerts', count(*), count(DISTINCT alert_id) FROM silver_aml_alerts
) AS stored (table_name, total_rows, unique_keys)
JOIN key_readiness_check AS source USING (table_name)
