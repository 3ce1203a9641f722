SELECT transaction_id, count(*) AS record_count, count(DISTINCT ingestion_timestamp) AS distinct_ingestion_times
FROM transaction_batches
GROUP BY ALL
HAVING record_count > 1
