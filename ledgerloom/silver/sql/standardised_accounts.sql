SELECT
    account_id,
    customer_id,
    trim(account_type, ' ') AS account_type,
    branch_id,
    upper(trim(currency, ' ')) AS currency,
    CASE WHEN regexp_full_match(opening_date, ' *\d{4}-\d\d-\d\d *') AND opening_date NOT LIKE '%0000-%'
        THEN try_cast(trim(opening_date) AS DATE)
    END AS opening_date,
    upper(trim(status, ' ')) AS status,
    try_cast(credit_limit::VARCHAR AS DECIMAL(18, 2)) AS credit_limit
FROM bank_accounts
