SELECT
    merchant_id,
    trim(merchant_name, ' ') AS merchant_name,
    upper(trim(merchant_category, ' ')) AS merchant_category,
    upper(trim(city, ' ')) AS city,
    upper(trim(state, ' ')) AS state,
    upper(trim(country, ' ')) AS country,
    upper(trim(risk_rating, ' ')) AS risk_rating
FROM bank_merchants
