SELECT
    alert.* EXCLUDE (transaction_id, customer_id),
    alert.customer_id,
    c.first_name || ' ' || c.last_name AS customer_name,
    c.customer_segment,
    c.risk_rating AS customer_risk_rating,
    c.kyc_status,
    c.city,
    c.state,
    alert.transaction_id,
    t.transaction_timestamp,
    t.amount AS transaction_amount,
    t.currency,
    t.transaction_type,
    t.channel,
    t.status AS transaction_status,
    t.account_id,
    a.account_type,
    a.status AS account_status,
    t.merchant_id,
    m.merchant_name,
    m.merchant_category,
    m.risk_rating AS merchant_risk_rating,
    if(alert.severity IN ('HIGH', 'CRITICAL'), 1, 0) AS is_high_priority,
    if(c.risk_rating IN ('HIGH', 'CRITICAL') OR m.risk_rating IN ('HIGH', 'CRITICAL'), 1, 0)
        AS involves_high_risk_party
FROM silver_aml_alerts AS alert
LEFT JOIN silver_customers AS c ON c.customer_id = alert.customer_id
LEFT JOIN silver_transactions AS t ON t.transaction_id = alert.transaction_id
LEFT JOIN silver_accounts AS a ON a.account_id = t.account_id
LEFT JOIN silver_merchants AS m ON m.merchant_id = t.merchant_id
