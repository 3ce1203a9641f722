SELECT
    merged.customer_id, merged.first_name, merged.last_name, gender, date_of_birth, merged.city, merged.state,
    country, merged.kyc_status, merged.risk_rating, customer_segment
FROM customer_upsert AS merged
LEFT JOIN silver_customers AS former ON former.customer_id IS NOT DISTINCT FROM merged.customer_id
