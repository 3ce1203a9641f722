-- The version of each transaction that the unprocessed batches bring.
SELECT * EXCLUDE (ingestion_timestamp, rejection_reason)
FROM screened_transactions AS record
WHERE rejection_reason IS NULL AND batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM processed_batches)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY
        ingestion_timestamp DESC,
        list_count([
            transaction_timestamp::VARCHAR, merchant_id, transaction_type, channel,
            amount::VARCHAR, currency, source_system
        ]) DESC,
        record
) = 1
