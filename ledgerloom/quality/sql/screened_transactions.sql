-- The silver transactions, which have no batch_id, and all standardised batch rows, with their first fault.
SELECT
    *,
    coalesce(
        if(transaction_id IS NULL, 'NULL_TRANSACTION_ID', NULL),
        if(customer_id IS NULL, 'NULL_CUSTOMER_ID', NULL),
        if(account_id IS NULL, 'NULL_ACCOUNT_ID', NULL),
        if(status IN ('SUCCESS', 'FAILED', 'PENDING', 'REVERSED'), NULL, 'INVALID_STATUS')
    ) AS rejection_reason
FROM (
    SELECT * FROM silver_transactions
    UNION ALL BY NAME
    SELECT * FROM standardised_deliveries WHERE batch_id IS NOT NULL
)
