SELECT 'customer_segment_report' AS table_name, count(*) AS row_count FROM customer_segment_report
UNION ALL SELECT 'customer_risk_report', count(*) FROM customer_risk_report
UNION ALL SELECT 'top_customers_by_value', count(*) FROM top_customers_by_value
UNION ALL SELECT 'transaction_status_report', count(*) FROM transaction_status_report
UNION ALL SELECT 'channel_report', count(*) FROM channel_report
UNION ALL SELECT 'transaction_type_report', count(*) FROM transaction_type_report
UNION ALL SELECT 'monthly_transaction_trend', count(*) FROM monthly_transaction_trend
UNION ALL SELECT 'transaction_success_rate', count(*) FROM transaction_success_rate
UNION ALL SELECT 'merchant_category_report', count(*) FROM merchant_category_report
UNION ALL SELECT 'financial_risk_by_status', count(*) FROM financial_risk_by_status
UNION ALL SELECT 'unmapped_merchant_impact', count(*) FROM unmapped_merchant_impact
UNION ALL SELECT 'alert_severity_report', count(*) FROM alert_severity_report
UNION ALL SELECT 'alert_case_status_report', count(*) FROM alert_case_status_report
UNION ALL SELECT 'top_alerted_high_risk_customers', count(*) FROM top_alerted_high_risk_customers
UNION ALL SELECT 'top_branches_by_value', count(*) FROM top_branches_by_value
