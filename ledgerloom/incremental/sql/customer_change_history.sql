WITH states AS (
    SELECT * EXCLUDE (update_timestamp), make_timestamp(epoch_us(update_timestamp)) AS valid_from
    FROM customer_updates AS record
    WHERE update_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, update_timestamp ORDER BY record) = 1
    UNION ALL
    SELECT customer_id, first_name, last_name, city, state, kyc_status, risk_rating, NULL
    FROM silver_customers
    WHERE customer_id IS NOT NULL
),
changes AS (
    SELECT *, [first_name, last_name, city, state, kyc_status, risk_rating] AS details
    FROM states
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_id,
    (row_number() OVER in_order)::INT AS version,
    * EXCLUDE (customer_id, details),
    lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
