SELECT
    min(date_of_birth) AS earliest_dob,
    max(date_of_birth) AS latest_dob,
    count(*) FILTER (date_of_birth > DATE '2025-03-01') AS future_dob_records,
    (SELECT count(*) FROM silver_accounts WHERE opening_date > DATE '2025-03-01' OR credit_limit < 0)
        AS invalid_account_records,
    (SELECT count(*) FROM silver_aml_alerts WHERE alert_timestamp > TIMESTAMP '2025-03-01') AS future_alerts
FROM silver_customers
