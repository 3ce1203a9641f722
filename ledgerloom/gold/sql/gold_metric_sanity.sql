SELECT
    count(*) AS total_transactions,
    sum(if(status = 'SUCCESS', 1, 0))::BIGINT AS successful_transactions,
    sum(if(status = 'FAILED', 1, 0))::BIGINT AS failed_transactions,
    sum(if(status = 'PENDING', 1, 0))::BIGINT AS pending_transactions,
    sum(if(status = 'REVERSED', 1, 0))::BIGINT AS reversed_transactions,
    sum(if(amount IS NULL, 1, 0))::BIGINT AS null_amounts,
    sum(if(amount < 0, 1, 0))::BIGINT AS negative_amounts
FROM silver_transactions
