SELECT t.transaction_id, t.customer_id, t.transaction_timestamp, h.kyc_status, h.risk_rating, h.valid_from
FROM silver_transactions AS t
ASOF LEFT JOIN (
    SELECT *, coalesce(valid_from, TIMESTAMP '0001-01-01') AS in_force_since FROM customer_change_history
) AS h ON h.customer_id = t.customer_id AND t.transaction_timestamp >= h.in_force_since
