WITH copies (name, key_value, version) AS (
    SELECT
        'accounts', account_id,
        concat_ws('|', customer_id, account_type, branch_id, currency, opening_date, status, credit_limit)
    FROM standardised_accounts
    UNION ALL
    SELECT
        'transactions', transaction_id,
        concat_ws(
            '|', customer_id, account_id, merchant_id, transaction_timestamp, transaction_type,
            channel, amount, currency, status, source_system
        )
    FROM standardised_transactions
    UNION ALL
    SELECT 'merchants', merchant_id, concat_ws('|', merchant_name, merchant_category, city, state, country, risk_rating)
    FROM standardised_merchants
    UNION ALL
    SELECT 'branches', branch_id, concat_ws('|', branch_name, city, state, branch_type)
    FROM standardised_branches
    UNION ALL
    SELECT
        'aml_alerts', alert_id,
        concat_ws('|', transaction_id, customer_id, alert_timestamp, alert_type, severity, case_status, investigator)
    FROM standardised_alerts
),
repeated AS (
    SELECT name, count(DISTINCT version) AS versions FROM copies GROUP BY name, key_value HAVING count(*) > 1
)
SELECT
    table_name,
    count(versions) AS duplicate_keys,
    sum((versions = 1)::INT)::BIGINT AS exact_duplicates,
    sum((versions > 1)::INT)::BIGINT AS conflicting_duplicates
FROM unnest(['accounts', 'transactions', 'merchants', 'branches', 'aml_alerts']) AS sources (table_name)
LEFT JOIN repeated ON name = table_name
GROUP BY table_name
