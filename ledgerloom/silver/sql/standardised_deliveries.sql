-- The first full load, which has no batch_id, followed by the later batches.
SELECT
    transaction_id,
    CASE
        WHEN regexp_full_match(transaction_timestamp, '\d{4}(-\d\d-|/\d\d/)\d\d \d\d:\d\d:\d\d')
            AND transaction_timestamp NOT LIKE '0000%'
        THEN try_strptime(transaction_timestamp, ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S'])
    END AS transaction_timestamp,
    customer_id,
    account_id,
    merchant_id,
    upper(trim(transaction_type, ' ')) AS transaction_type,
    upper(trim(channel, ' ')) AS channel,
    try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
    upper(trim(currency, ' ')) AS currency,
    upper(trim(status, ' ')) AS status,
    upper(trim(source_system, ' ')) AS source_system,
    make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp,
    batch_id
FROM (SELECT * FROM bank_transactions UNION ALL BY NAME SELECT * FROM transaction_batches)
