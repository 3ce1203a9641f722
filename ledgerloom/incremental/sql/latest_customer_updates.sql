SELECT * REPLACE (make_timestamp(epoch_us(update_timestamp)) AS update_timestamp)
FROM customer_updates AS record
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_timestamp DESC NULLS LAST, record) = 1
