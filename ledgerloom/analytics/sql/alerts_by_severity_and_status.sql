SELECT severity, case_status, count(*) AS alert_count
FROM silver_aml_alerts
GROUP BY ALL
ORDER BY severity, case_status
