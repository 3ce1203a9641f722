WITH activity AS (
    SELECT
        customer_id,
        count(transaction_id) AS total,
        count(transaction_id) FILTER (status = 'SUCCESS') AS successful,
        sum(amount) FILTER (status = 'SUCCESS') AS value,
        round(((value * 10000000)::HUGEINT // count(amount) FILTER (status = 'SUCCESS'))::DECIMAL(30) * 0.0000001, 6)
            AS average
    FROM incremental_silver_merge
    GROUP BY customer_id
)
SELECT
    customer_id,
    total_accounts,
    active_accounts,
    coalesce(total, 0) AS total_transactions,
    coalesce(successful, 0) AS successful_transactions,
    coalesce(value, 0) AS total_transaction_amount,
    average AS average_transaction_amount,
    coalesce(total, 0) <> former.total_transactions
        OR coalesce(successful, 0) <> former.successful_transactions
        OR coalesce(value, 0) <> former.total_transaction_amount
        OR average IS DISTINCT FROM former.average_transaction_amount AS is_changed
FROM gold_customer_360 AS former
LEFT JOIN activity USING (customer_id)
