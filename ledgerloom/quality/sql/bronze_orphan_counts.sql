SELECT
    (SELECT count(*) FROM bank_transactions ANTI JOIN bank_merchants USING (merchant_id)) AS orphan_transactions,
    (SELECT count(*) FROM bank_accounts ANTI JOIN bank_customers USING (customer_id)) AS orphan_accounts
