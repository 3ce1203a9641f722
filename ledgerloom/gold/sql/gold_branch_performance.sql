WITH activity AS (
    SELECT
        branch_id,
        count(DISTINCT a.account_id) AS accounts,
        count(DISTINCT a.account_id) FILTER (a.status = 'ACTIVE') AS active,
        count(DISTINCT a.account_id) FILTER (a.status = 'CLOSED') AS closed,
        count(DISTINCT transaction_id) AS total,
        count(DISTINCT transaction_id) FILTER (t.status = 'SUCCESS') AS successful,
        sum(amount) FILTER (t.status = 'SUCCESS') AS value,
        count(amount) FILTER (t.status = 'SUCCESS') AS priced
    FROM silver_accounts AS a
    LEFT JOIN silver_transactions AS t ON t.account_id = a.account_id
    GROUP BY branch_id
)
SELECT
    b.*,
    coalesce(accounts, 0) AS total_accounts,
    coalesce(active, 0) AS active_accounts,
    coalesce(closed, 0) AS closed_accounts,
    coalesce(total, 0) AS total_transactions,
    coalesce(successful, 0) AS successful_transactions,
    coalesce(value, 0) AS successful_transaction_amount,
    round(((value * 10000000)::HUGEINT // priced)::DECIMAL(30) * 0.0000001, 6)
        AS average_successful_transaction_amount
FROM silver_branches AS b
LEFT JOIN activity USING (branch_id)
