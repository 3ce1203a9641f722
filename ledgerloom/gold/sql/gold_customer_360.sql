-- A mean is cut off after one spare decimal by integer division and then rounded, which keeps it exact.
WITH owned AS (
    SELECT
        customer_id,
        count(DISTINCT account_id) AS total,
        count(DISTINCT account_id) FILTER (status = 'ACTIVE') AS active
    FROM silver_accounts
    GROUP BY customer_id
),
activity AS (
    SELECT
        customer_id,
        count(DISTINCT transaction_id) AS total,
        count(DISTINCT transaction_id) FILTER (status = 'SUCCESS') AS successful,
        sum(amount) FILTER (status = 'SUCCESS') AS value,
        count(amount) FILTER (status = 'SUCCESS') AS priced
    FROM silver_transactions
    GROUP BY customer_id
)
SELECT
    c.*,
    coalesce(owned.total, 0) AS total_accounts,
    coalesce(active, 0) AS active_accounts,
    coalesce(activity.total, 0) AS total_transactions,
    coalesce(successful, 0) AS successful_transactions,
    coalesce(value, 0) AS total_transaction_amount,
    round(((value * 10000000)::HUGEINT // priced)::DECIMAL(30) * 0.0000001, 6) AS average_transaction_amount
FROM silver_customers AS c
LEFT JOIN owned USING (customer_id)
LEFT JOIN activity USING (customer_id)
