SELECT table_name, metric, total_rows
FROM gold_layer_build
JOIN (
    VALUES
        ('customer_360', 'Customers'), ('transaction_analytics', 'Transactions'), ('aml_risk', 'AML Alerts'),
        ('account_analytics', 'Accounts'), ('branch_performance', 'Branches')
) AS metrics (table_name, metric) USING (table_name)
