SELECT unnest(names) AS check_name, unnest(checked) AS checked_records, unnest(broken) AS issue_count
FROM (
    SELECT
        [
            'transaction_by_other_than_account_owner',
            'transaction_in_other_currency_than_account',
            'transaction_before_account_opening'
        ],
        [
            count(t.customer_id || a.customer_id),
            count(t.currency || a.currency),
            count(*) FILTER (transaction_timestamp IS NOT NULL AND opening_date IS NOT NULL)
        ],
        [
            count(*) FILTER (t.customer_id <> a.customer_id),
            count(*) FILTER (t.currency <> a.currency),
            count(*) FILTER (transaction_timestamp < opening_date)
        ]
    FROM silver_transactions AS t
    JOIN silver_accounts AS a USING (account_id)
    UNION ALL
    SELECT
        ['alert_on_other_than_transaction_customer', 'alert_before_transaction'],
        [count(alert.customer_id || t.customer_id), count(alert_timestamp - transaction_timestamp)],
        [
            count(*) FILTER (alert.customer_id <> t.customer_id),
            count(*) FILTER (alert_timestamp < transaction_timestamp)
        ]
    FROM silver_aml_alerts AS alert
    JOIN silver_transactions AS t USING (transaction_id)
) AS checks (names, checked, broken)
