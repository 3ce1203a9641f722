SELECT
    t.transaction_id,
    t.transaction_timestamp,
    t.customer_id,
    c.first_name || ' ' || c.last_name AS customer_name,
    c.customer_segment,
    c.risk_rating AS customer_risk_rating,
    c.city AS customer_city,
    c.state AS customer_state,
    t.account_id,
    a.account_type,
    a.status AS account_status,
    t.merchant_id,
    m.merchant_name,
    m.merchant_category,
    m.risk_rating AS merchant_risk_rating,
    t.transaction_type,
    t.channel,
    t.amount,
    t.currency,
    t.status AS transaction_status,
    t.source_system,
    if(t.status = 'SUCCESS', 1, 0) AS is_successful,
    if(t.amount < 0, 1, 0) AS is_negative_amount,
    if(t.merchant_id IS NOT NULL AND m.merchant_id IS NULL, 1, 0) AS is_unmapped_merchant
FROM silver_transactions AS t
LEFT JOIN silver_customers AS c ON c.customer_id = t.customer_id
LEFT JOIN silver_accounts AS a ON a.account_id = t.account_id
LEFT JOIN silver_merchants AS m ON m.merchant_id = t.merchant_id
