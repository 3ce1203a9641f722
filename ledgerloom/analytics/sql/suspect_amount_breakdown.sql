SELECT
    if(amount IS NULL, 'NULL_AMOUNT', 'NEGATIVE_AMOUNT') AS issue,
    transaction_type,
    status,
    count(*) AS transaction_count,
    sum(amount) AS total_amount,
    min(amount) AS minimum_amount
FROM silver_transactions
WHERE coalesce(amount < 0, true)
GROUP BY ALL
