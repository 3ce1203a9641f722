SELECT
    alert_id,
    transaction_id,
    customer_id,
    CASE
        WHEN regexp_full_match(alert_timestamp, ' *\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)? *')
            AND alert_timestamp NOT LIKE '%0000-%'
        THEN try_strptime(trim(alert_timestamp), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])
    END AS alert_timestamp,
    upper(trim(alert_type, ' ')) AS alert_type,
    upper(trim(severity, ' ')) AS severity,
    upper(trim(case_status, ' ')) AS case_status,
    trim(investigator, ' ') AS investigator
FROM aml_alerts
