WITH raw_counts AS (
    SELECT 'customers' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM bank_customers
    UNION ALL BY NAME SELECT 'accounts' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM bank_accounts
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM bank_transactions
    UNION ALL BY NAME SELECT 'merchants' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM bank_merchants
    UNION ALL BY NAME SELECT 'branches' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM bank_branches
    UNION ALL BY NAME SELECT 'aml_alerts' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM aml_alerts
),
clean_counts AS (
    SELECT 'customers' AS table_name, count(COLUMNS(*)) FROM standardised_customers
    UNION ALL BY NAME SELECT 'accounts' AS table_name, count(COLUMNS(*)) FROM standardised_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, count(COLUMNS(*)) FROM standardised_transactions
    UNION ALL BY NAME SELECT 'merchants' AS table_name, count(COLUMNS(*)) FROM standardised_merchants
    UNION ALL BY NAME SELECT 'branches' AS table_name, count(COLUMNS(*)) FROM standardised_branches
    UNION ALL BY NAME SELECT 'aml_alerts' AS table_name, count(COLUMNS(*)) FROM standardised_alerts
)
SELECT
    table_name,
    column_name,
    total_records,
    present_records,
    total_records - present_records AS raw_nulls,
    total_records - clean_records AS standardised_nulls
FROM (UNPIVOT raw_counts ON COLUMNS(* EXCLUDE (table_name, total_records)) INTO NAME column_name VALUE present_records)
JOIN (UNPIVOT clean_counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE clean_records)
    USING (table_name, column_name)
