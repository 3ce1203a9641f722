WITH silver AS (
    SELECT count(*) AS successes, coalesce(sum(amount), 0) AS amount
    FROM silver_transactions
    WHERE status = 'SUCCESS'
),
reached AS (
    SELECT count(c.customer_id) AS customers, count(a.account_id) AS accounts, count(b.branch_id) AS branches
    FROM silver_transactions AS t
    LEFT JOIN silver_customers AS c ON c.customer_id = t.customer_id
    LEFT JOIN silver_accounts AS a ON a.account_id = t.account_id
    LEFT JOIN silver_branches AS b ON b.branch_id = a.branch_id
    WHERE t.status = 'SUCCESS'
),
marts (table_name, attributed_rows, amount) AS (
    SELECT 'customer_360', (SELECT customers FROM reached), sum(total_transaction_amount)
    FROM gold_customer_360
    UNION ALL
    SELECT 'account_analytics', (SELECT accounts FROM reached), sum(successful_transaction_amount)
    FROM gold_account_analytics
    UNION ALL
    SELECT 'branch_performance', (SELECT branches FROM reached), sum(successful_transaction_amount)
    FROM gold_branch_performance
)
SELECT
    table_name,
    (SELECT amount FROM silver) AS silver_amount,
    coalesce(amount, 0) AS mart_amount,
    (SELECT successes FROM silver) - attributed_rows AS unattributed_rows,
    (SELECT amount FROM silver) - coalesce(amount, 0) AS unattributed_amount
FROM marts
