WITH repeats AS (
    SELECT * EXCLUDE (batch_id) FROM pending_changes INTERSECT SELECT * FROM silver_transactions
)
SELECT
    batch_id,
    count(*) - count(known.transaction_id) AS inserted,
    count(known.transaction_id) - count(repeats.transaction_id) AS updated,
    count(repeats.transaction_id) AS unchanged
FROM pending_changes AS change
LEFT JOIN silver_transactions AS known ON known.transaction_id = change.transaction_id
LEFT JOIN repeats ON repeats.transaction_id = change.transaction_id
GROUP BY batch_id
