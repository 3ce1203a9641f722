SELECT
    date_trunc('month', transaction_timestamp)::TIMESTAMP AS transaction_month,
    count(*) FILTER (side = 'before') AS count_before,
    count(*) FILTER (side = 'after') AS count_after,
    coalesce(sum(amount) FILTER (side = 'before' AND status = 'SUCCESS'), 0) AS amount_before,
    coalesce(sum(amount) FILTER (side = 'after' AND status = 'SUCCESS'), 0) AS amount_after,
    count_before <> count_after OR amount_before <> amount_after AS is_restated
FROM (
    SELECT *, 'before' AS side FROM silver_transactions
    UNION ALL BY NAME
    SELECT *, 'after' AS side FROM incremental_silver_merge
)
GROUP BY transaction_month
