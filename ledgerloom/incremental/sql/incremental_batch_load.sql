SELECT * REPLACE (make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp)
FROM transaction_batches
ANTI JOIN processed_batches USING (batch_id)
