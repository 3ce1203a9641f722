SELECT *
FROM standardised_merchants AS record
QUALIFY row_number() OVER (
    PARTITION BY merchant_id
    ORDER BY list_count([merchant_name, merchant_category, city, state, country, risk_rating]) DESC, record
) = 1
