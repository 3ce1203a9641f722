SELECT 'transactions_without_customer' AS check_name, count(*) AS issue_count
FROM gold_transaction_analytics WHERE customer_id IS NULL
UNION ALL
SELECT 'transactions_without_account', count(*) FROM gold_transaction_analytics WHERE account_id IS NULL
UNION ALL
SELECT 'transactions_with_unmapped_merchant', count(*) FROM gold_transaction_analytics WHERE is_unmapped_merchant = 1
UNION ALL
SELECT 'aml_alerts_without_transaction', count(*) FROM gold_aml_risk WHERE transaction_id IS NULL
UNION ALL
SELECT 'aml_alerts_without_customer', count(*) FROM gold_aml_risk WHERE customer_id IS NULL
