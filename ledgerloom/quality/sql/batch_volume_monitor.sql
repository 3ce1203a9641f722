WITH batches AS (
    SELECT
        batch_id,
        min(ingestion_timestamp) AS first_loaded_at,
        count(*) AS total_records,
        count(*) - count(amount) AS null_amount,
        count(*) - count(DISTINCT transaction_id) AS duplicate_transaction_ids,
        if(count(rejection_reason) + duplicate_transaction_ids = 0, 'PASS', 'FAIL') AS gate_status,
        if(null_amount = 0, 'PASS', 'WARNING') AS amount_quality_status
    FROM screened_transactions
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
)
SELECT
    *,
    lag(total_records) OVER (ORDER BY first_loaded_at, batch_id) AS previous_records,
    100 * (total_records - previous_records) / previous_records AS change_pct,
    coalesce(abs(change_pct) > 50, false) AS is_unexpected
FROM batches
