SELECT *
FROM standardised_transactions AS record
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY
        list_count([
            transaction_timestamp::VARCHAR, customer_id, account_id, merchant_id, transaction_type,
            channel, amount::VARCHAR, currency, status, source_system
        ]) DESC,
        record
) = 1
