SELECT
    1 AS attempt,
    total_records,
    gate_status,
    amount_quality_status,
    if(gate_status = 'PASS', total_records, 0) AS published_rows,
    if(gate_status = 'PASS', (SELECT coalesce(sum(amount), 0) FROM silver_transactions WHERE status = 'SUCCESS'), 0)
        AS published_successful_amount
FROM transaction_quality_gate
UNION ALL
SELECT
    2,
    count(*),
    if(count(*) > 0, 'PASS', 'FAIL'),
    if(bool_and(amount IS NOT NULL), 'PASS', 'WARNING'),
    count(*),
    coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0)
FROM transaction_quarantine
WHERE rejection_reason IS NULL
