SELECT batch_id, make_timestamp(epoch_us(max(processed_at))) AS processed_at
FROM processed_batches
GROUP BY batch_id
