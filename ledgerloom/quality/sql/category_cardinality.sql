WITH records (table_name, categories) AS (
    SELECT 'customers', MAP {
        'kyc_status': kyc_status, 'risk_rating': risk_rating, 'customer_segment': customer_segment, 'gender': gender
    }
    FROM bank_customers
    UNION ALL
    SELECT 'accounts', MAP {'account_type': account_type, 'status': status, 'currency': currency} FROM bank_accounts
    UNION ALL
    SELECT 'transactions', MAP {'transaction_type': transaction_type, 'channel': channel, 'status': status}
    FROM bank_transactions
    UNION ALL
    SELECT 'merchants', MAP {'merchant_category': merchant_category} FROM bank_merchants
    UNION ALL
    SELECT 'branches', MAP {'branch_type': branch_type} FROM bank_branches
    UNION ALL
    SELECT 'aml_alerts', MAP {'alert_type': alert_type, 'severity': severity, 'case_status': case_status}
    FROM aml_alerts
),
spellings AS (
    SELECT
        table_name,
        entry.key AS column_name,
        entry.value AS delivered,
        CASE
            WHEN column_name = 'account_type' THEN trim(delivered, ' ')
            WHEN column_name = 'gender' AND upper(trim(delivered, ' ')) IN ('MALE', 'FEMALE', 'OTHER')
                THEN upper(trim(delivered, ' '))[1]
            ELSE upper(trim(delivered, ' '))
        END AS cleaned
    FROM (SELECT table_name, unnest(map_entries(categories)) AS entry FROM records)
)
SELECT
    table_name,
    column_name,
    count(DISTINCT delivered) AS raw_values,
    count(DISTINCT cleaned) AS clean_values,
    count(*) FILTER (delivered <> cleaned) AS respelled_records
FROM spellings
GROUP BY ALL
