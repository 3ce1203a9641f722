SELECT layer, table_name, entry.key AS column_name, entry.value AS category_value, count(*) AS record_count
FROM (
    SELECT layer, table_name, unnest(map_entries(categories)) AS entry
    FROM (
        SELECT 'bronze', 'transactions', MAP {'currency': currency, 'status': status, 'source_system': source_system}
        FROM bank_transactions
        UNION ALL
        SELECT 'bronze', 'merchants', MAP {'merchant_category': merchant_category} FROM bank_merchants
        UNION ALL
        SELECT 'bronze', 'aml_alerts', MAP {'severity': severity} FROM aml_alerts
        UNION ALL
        SELECT 'silver', 'customers', MAP {
            'kyc_status': kyc_status, 'risk_rating': risk_rating, 'customer_segment': customer_segment, 'gender': gender
        }
        FROM silver_customers
        UNION ALL
        SELECT 'silver', 'accounts', MAP {'account_type': account_type, 'status': status, 'currency': currency}
        FROM silver_accounts
        UNION ALL
        SELECT 'silver', 'transactions', MAP {
            'transaction_type': transaction_type, 'channel': channel, 'status': status
        }
        FROM silver_transactions
        UNION ALL
        SELECT 'silver', 'merchants', MAP {'merchant_category': merchant_category} FROM silver_merchants
        UNION ALL
        SELECT 'silver', 'branches', MAP {'branch_type': branch_type} FROM silver_branches
        UNION ALL
        SELECT 'silver', 'aml_alerts', MAP {'alert_type': alert_type, 'severity': severity, 'case_status': case_status}
        FROM silver_aml_alerts
    ) AS records (layer, table_name, categories)
)
GROUP BY ALL
