SELECT * EXCLUDE (ingestion_timestamp, batch_id)
FROM screened_transactions
WHERE batch_id IS NULL
