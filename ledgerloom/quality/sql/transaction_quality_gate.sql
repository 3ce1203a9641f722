SELECT
    *,
    if(
        null_transaction_id + null_customer_id + null_account_id + invalid_status + duplicate_transaction_ids = 0,
        'PASS', 'FAIL'
    ) AS gate_status,
    if(null_amount = 0, 'PASS', 'WARNING') AS amount_quality_status
FROM (
    SELECT
        count(*) AS total_records,
        nullif(count(*), 0) - count(transaction_id) AS null_transaction_id,
        nullif(count(*), 0) - count(customer_id) AS null_customer_id,
        nullif(count(*), 0) - count(account_id) AS null_account_id,
        nullif(count(*), 0) - count(*) FILTER (status IN ('SUCCESS', 'FAILED', 'PENDING', 'REVERSED'))
            AS invalid_status,
        nullif(count(*), 0) - count(amount) AS null_amount,
        count(*) - count(DISTINCT transaction_id) AS duplicate_transaction_ids
    FROM silver_transactions
)
