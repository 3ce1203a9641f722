SELECT account_status, count(*) AS account_count, sum(successful_transaction_amount) AS transaction_value
FROM gold_account_analytics
GROUP BY account_status
