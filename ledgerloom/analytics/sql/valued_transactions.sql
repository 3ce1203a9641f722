-- The transaction mart with what each row adds to the sum, and to the mean, of successful amounts.
SELECT
    *,
    if(is_successful = 1, amount, 0) AS contribution,
    if(is_successful = 1, (amount::DECIMAL(28, 2) * 10000000)::HUGEINT, NULL) AS ten_millionths
FROM gold_transaction_analytics
