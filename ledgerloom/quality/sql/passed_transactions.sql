SELECT * EXCLUDE (rejection_reason) FROM transaction_quarantine WHERE rejection_reason IS NULL
