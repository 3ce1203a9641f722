SELECT table_name, unnest(names) AS column_name, total_rows, total_rows - unnest(present) AS null_count
FROM (
    SELECT
        'customer_360', count(*), ['customer_id', 'customer_segment', 'risk_rating'],
        [count(customer_id), count(customer_segment), count(risk_rating)]
    FROM gold_customer_360
    UNION ALL
    SELECT
        'transaction_analytics', count(*), ['transaction_id', 'customer_id', 'account_id'],
        [count(transaction_id), count(customer_id), count(account_id)]
    FROM gold_transaction_analytics
    UNION ALL
    SELECT
        'aml_risk', count(*), ['alert_id', 'customer_id', 'transaction_id'],
        [count(alert_id), count(customer_id), count(transaction_id)]
    FROM gold_aml_risk
    UNION ALL
    SELECT
        'account_analytics', count(*), ['account_id', 'customer_id', 'branch_id'],
        [count(account_id), count(customer_id), count(branch_id)]
    FROM gold_account_analytics
    UNION ALL
    SELECT
        'branch_performance', count(*), ['branch_id', 'city', 'state'],
        [count(branch_id), count(city), count(state)]
    FROM gold_branch_performance
) AS marts (table_name, total_rows, names, present)
