-- For each repeated key and each other column: how many distinct values its standardised copies have.
UNPIVOT (
    SELECT 'customers' AS table_name, customer_id AS key_value, count(DISTINCT COLUMNS(* EXCLUDE (customer_id)))
    FROM standardised_customers GROUP BY key_value HAVING count(*) > 1
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, account_id AS key_value, count(DISTINCT COLUMNS(* EXCLUDE (account_id)))
    FROM standardised_accounts GROUP BY key_value HAVING count(*) > 1
    UNION ALL BY NAME
    SELECT
        'transactions' AS table_name, transaction_id AS key_value, count(DISTINCT COLUMNS(* EXCLUDE (transaction_id)))
    FROM standardised_transactions GROUP BY key_value HAVING count(*) > 1
    UNION ALL BY NAME
    SELECT 'merchants' AS table_name, merchant_id AS key_value, count(DISTINCT COLUMNS(* EXCLUDE (merchant_id)))
    FROM standardised_merchants GROUP BY key_value HAVING count(*) > 1
    UNION ALL BY NAME
    SELECT 'branches' AS table_name, branch_id AS key_value, count(DISTINCT COLUMNS(* EXCLUDE (branch_id)))
    FROM standardised_branches GROUP BY key_value HAVING count(*) > 1
    UNION ALL BY NAME
    SELECT 'aml_alerts' AS table_name, alert_id AS key_value, count(DISTINCT COLUMNS(* EXCLUDE (alert_id)))
    FROM standardised_alerts GROUP BY key_value HAVING count(*) > 1
)
ON COLUMNS(* EXCLUDE (table_name, key_value))
INTO NAME column_name VALUE versions
