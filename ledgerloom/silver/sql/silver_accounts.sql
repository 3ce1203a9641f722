SELECT *
FROM standardised_accounts AS record
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY
        list_count([
            customer_id, account_type, branch_id, currency, opening_date::VARCHAR, status, credit_limit::VARCHAR
        ]) DESC,
        record
) = 1
