SELECT 'customer_360' AS table_name, count(*) AS total_rows, count(DISTINCT customer_id) AS unique_keys
FROM gold_customer_360
UNION ALL SELECT 'transaction_analytics', count(*), count(DISTINCT transaction_id) FROM gold_transaction_analytics
UNION ALL SELECT 'aml_risk', count(*), count(DISTINCT alert_id) FROM gold_aml_risk
UNION ALL SELECT 'account_analytics', count(*), count(DISTINCT account_id) FROM gold_account_analytics
UNION ALL SELECT 'branch_performance', count(*), count(DISTINCT branch_id) FROM gold_branch_performance
