SELECT batch_id, count(*) AS record_count, count(DISTINCT ingestion_timestamp) AS load_count
FROM transaction_batches
GROUP BY batch_id
UNION ALL
SELECT 'BATCH_032', count(*), 1
FROM checked_lines
WHERE rejection_reason IS NULL AND 'BATCH_032' NOT IN (SELECT batch_id FROM transaction_batches)
HAVING count(*) > 0
