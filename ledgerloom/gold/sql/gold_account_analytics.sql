WITH activity AS (
    SELECT
        account_id,
        count(DISTINCT transaction_id) AS total,
        count(DISTINCT transaction_id) FILTER (status = 'SUCCESS') AS successful,
        count(DISTINCT transaction_id) FILTER (status = 'FAILED') AS failed,
        count(DISTINCT transaction_id) FILTER (status = 'REVERSED') AS reversed,
        count(DISTINCT transaction_id) FILTER (status = 'PENDING') AS pending,
        sum(amount) FILTER (status = 'SUCCESS') AS value,
        count(amount) FILTER (status = 'SUCCESS') AS priced,
        max(transaction_timestamp) AS last_transaction_timestamp
    FROM silver_transactions
    GROUP BY account_id
)
SELECT
    a.* RENAME (status AS account_status),
    coalesce(total, 0) AS total_transactions,
    coalesce(successful, 0) AS successful_transactions,
    coalesce(failed, 0) AS failed_transactions,
    coalesce(reversed, 0) AS reversed_transactions,
    coalesce(pending, 0) AS pending_transactions,
    coalesce(value, 0) AS successful_transaction_amount,
    round(((value * 10000000)::HUGEINT // priced)::DECIMAL(30) * 0.0000001, 6)
        AS average_successful_transaction_amount,
    last_transaction_timestamp
FROM silver_accounts AS a
LEFT JOIN activity USING (account_id)
