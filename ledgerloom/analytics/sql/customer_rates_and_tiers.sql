SELECT
    customer_id,
    round((successful_transactions * 100000 // nullif(total_transactions, 0)) * 0.001, 2) AS success_rate_pct,
    round((active_accounts * 100000 // nullif(total_accounts, 0)) * 0.001, 2) AS account_activity_pct,
    CASE
        WHEN total_transactions >= 30 THEN 'HIGH_ACTIVITY'
        WHEN total_transactions >= 10 THEN 'MEDIUM_ACTIVITY'
        ELSE 'LOW_ACTIVITY'
    END AS activity_tier,
    CASE
        WHEN total_transaction_amount >= 10000 THEN 'HIGH_VALUE'
        WHEN total_transaction_amount >= 2000 THEN 'MEDIUM_VALUE'
        ELSE 'LOW_VALUE'
    END AS value_tier
FROM gold_customer_360
