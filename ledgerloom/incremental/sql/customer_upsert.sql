SELECT * EXCLUDE (update_timestamp) FROM latest_customer_updates
UNION ALL
SELECT customer_id, first_name, last_name, city, state, kyc_status, risk_rating
FROM silver_customers
ANTI JOIN customer_updates USING (customer_id)
