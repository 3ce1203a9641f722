SELECT *
FROM standardised_customers AS record
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY
        country IS NULL, state IS NULL, city IS NULL,
        kyc_status IS NULL, risk_rating IS NULL, customer_segment IS NULL,
        record
) = 1
