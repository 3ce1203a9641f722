SELECT 'customers' AS table_name, customer_id AS key_value FROM bank_customers
UNION ALL SELECT 'accounts', account_id FROM bank_accounts
UNION ALL SELECT 'transactions', transaction_id FROM bank_transactions
UNION ALL SELECT 'merchants', merchant_id FROM bank_merchants
UNION ALL SELECT 'branches', branch_id FROM bank_branches
UNION ALL SELECT 'aml_alerts', alert_id FROM aml_alerts
