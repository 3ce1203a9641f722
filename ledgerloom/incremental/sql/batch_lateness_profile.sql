SELECT
    batch_id,
    CASE
        WHEN delay IS NULL THEN 'UNDATED'
        WHEN delay < 0 THEN 'POSTDATED'
        WHEN delay <= 1 THEN 'NEXT_DAY'
        WHEN delay <= 7 THEN 'WITHIN_WEEK'
        WHEN delay <= 31 THEN 'WITHIN_MONTH'
        ELSE 'LATER'
    END AS lateness,
    count(*) AS record_count,
    max(delay)::INT AS longest_delay_days
FROM (SELECT batch_id, ingestion_timestamp::DATE - transaction_timestamp::DATE AS delay FROM standardised_deliveries)
WHERE batch_id IS NOT NULL
GROUP BY ALL
