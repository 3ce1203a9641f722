SELECT *
FROM (
    SELECT 'accounts → customers', account_id, customer_id
    FROM silver_accounts ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'accounts → branches', account_id, branch_id
    FROM silver_accounts ANTI JOIN silver_branches USING (branch_id)
    UNION ALL
    SELECT 'transactions → customers', transaction_id, customer_id
    FROM silver_transactions ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'transactions → accounts', transaction_id, account_id
    FROM silver_transactions ANTI JOIN silver_accounts USING (account_id)
    UNION ALL
    SELECT 'transactions → merchants', transaction_id, merchant_id
    FROM silver_transactions ANTI JOIN silver_merchants USING (merchant_id)
    UNION ALL
    SELECT 'AML → transactions', alert_id, transaction_id
    FROM silver_aml_alerts ANTI JOIN silver_transactions USING (transaction_id)
    UNION ALL
    SELECT 'AML → customers', alert_id, customer_id
    FROM silver_aml_alerts ANTI JOIN silver_customers USING (customer_id)
) AS unmatched (relationship, child_id, missing_id)
WHERE missing_id IS NOT NULL
