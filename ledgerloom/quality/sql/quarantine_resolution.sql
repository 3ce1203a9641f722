WITH deliveries AS (
    SELECT
        coalesce(batch_id, 'BATCH_001') AS batch_id,
        transaction_id,
        rejection_reason,
        coalesce(ingestion_timestamp, '-infinity') AS loaded_at
    FROM screened_transactions
),
cases AS (
    SELECT batch_id, transaction_id, rejection_reason, count(*) AS record_count, max(loaded_at) AS last_loaded_at
    FROM deliveries
    WHERE rejection_reason IS NOT NULL
    GROUP BY ALL
),
valid AS (SELECT * FROM deliveries WHERE rejection_reason IS NULL)
SELECT
    cases.* EXCLUDE (last_loaded_at),
    CASE
        WHEN cases.transaction_id IS NULL THEN 'NO_ID'
        WHEN later.batch_id IS NOT NULL THEN 'CORRECTED'
        WHEN cases.transaction_id IN (SELECT transaction_id FROM valid) THEN 'VALID_VERSION_EXISTS'
        ELSE 'MISSING'
    END AS resolution,
    later.batch_id AS corrected_by_batch,
    later.loaded_at AS corrected_at
FROM cases
LEFT JOIN valid AS later ON later.transaction_id = cases.transaction_id AND later.loaded_at > last_loaded_at
QUALIFY row_number() OVER (
    PARTITION BY cases.batch_id, cases.transaction_id, cases.rejection_reason ORDER BY later.loaded_at, later.batch_id
) = 1
