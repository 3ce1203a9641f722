SELECT *
FROM standardised_alerts AS record
QUALIFY row_number() OVER (
    PARTITION BY alert_id
    ORDER BY
        list_count([
            transaction_id, customer_id, alert_timestamp::VARCHAR, alert_type, severity, case_status, investigator
        ]) DESC,
        record
) = 1
