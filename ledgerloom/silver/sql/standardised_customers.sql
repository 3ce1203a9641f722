SELECT
    customer_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    CASE upper(trim(gender, ' '))
        WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' WHEN 'OTHER' THEN 'O' ELSE upper(trim(gender, ' '))
    END AS gender,
    CASE WHEN regexp_full_match(date_of_birth, ' *\d{4}-\d\d-\d\d *') AND date_of_birth NOT LIKE '%0000-%'
        THEN try_cast(trim(date_of_birth) AS DATE)
    END AS date_of_birth,
    upper(trim(city, ' ')) AS city,
    upper(trim(state, ' ')) AS state,
    upper(trim(country, ' ')) AS country,
    upper(trim(kyc_status, ' ')) AS kyc_status,
    upper(trim(risk_rating, ' ')) AS risk_rating,
    upper(trim(customer_segment, ' ')) AS customer_segment
FROM bank_customers
