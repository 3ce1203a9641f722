SELECT * EXCLUDE (ingestion_timestamp, batch_id)
FROM standardised_deliveries
WHERE batch_id IS NULL
