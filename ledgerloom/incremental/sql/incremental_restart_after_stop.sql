SELECT batch_id, count(*) AS loaded_rows, 1::BIGINT AS control_rows FROM incremental_batch_load GROUP BY batch_id
UNION ALL
SELECT batch_id, 0, count(*) FROM processed_batches GROUP BY batch_id
