SELECT
    batch_id,
    make_timestamp(epoch_us(loaded_at)) AS ingestion_timestamp,
    record_count,
    batch_id IN (SELECT batch_id FROM processed_batches) AS is_processed,
    loaded_at = max(loaded_at) OVER () AS is_latest
FROM (
    SELECT batch_id, ingestion_timestamp AS loaded_at, count(*) AS record_count FROM transaction_batches GROUP BY ALL
)
