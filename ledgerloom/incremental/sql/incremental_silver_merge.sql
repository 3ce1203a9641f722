SELECT * FROM pending_changes
UNION ALL
SELECT *, 'BATCH_001' FROM silver_transactions ANTI JOIN pending_changes USING (transaction_id)
