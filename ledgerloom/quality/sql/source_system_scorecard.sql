SELECT
    source_system,
    count(*) AS total_records,
    count(*) - count(transaction_timestamp) AS undated_records,
    count(*) - count(amount) AS null_amounts,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) - count(transaction_id || customer_id || account_id)
        FILTER (status IN ('SUCCESS', 'FAILED', 'PENDING', 'REVERSED')) AS rejected_records,
    round((rejected_records * 100000 // total_records) * 0.001, 2) AS rejected_pct
FROM standardised_transactions
GROUP BY source_system
ORDER BY rejected_records DESC
