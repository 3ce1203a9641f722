"""Define the standard reports and write them to the analytics layer."""

from ledgerloom.analytics import reports
from ledgerloom.execution import map_concurrently, materialise, releasing_scratch
from ledgerloom.gold.layer import (
    AML_RISK,
    BRANCH_PERFORMANCE,
    CUSTOMER_360,
    TRANSACTION_ANALYTICS,
    Mart,
    MartTables,
)
from ledgerloom.sources.tables import Lakehouse

# Maps each analytics table name to its source mart and report function.
REPORTS = {
    "customer_segment_report": (CUSTOMER_360, reports.by_customer_segment),
    "customer_risk_report": (CUSTOMER_360, reports.by_customer_risk),
    "top_customers_by_value": (CUSTOMER_360, reports.top_customers),
    "transaction_status_report": (TRANSACTION_ANALYTICS, reports.by_transaction_status),
    "channel_report": (TRANSACTION_ANALYTICS, reports.by_channel),
    "transaction_type_report": (TRANSACTION_ANALYTICS, reports.by_transaction_type),
    "monthly_transaction_trend": (TRANSACTION_ANALYTICS, reports.by_month),
    "transaction_success_rate": (TRANSACTION_ANALYTICS, reports.success_rate),
    "merchant_category_report": (TRANSACTION_ANALYTICS, reports.by_merchant_category),
    "financial_risk_by_status": (TRANSACTION_ANALYTICS, reports.financial_risk),
    "unmapped_merchant_impact": (
        TRANSACTION_ANALYTICS,
        reports.unmapped_merchant_impact,
    ),
    "alert_severity_report": (AML_RISK, reports.by_severity),
    "alert_case_status_report": (AML_RISK, reports.by_case_status),
    "top_alerted_high_risk_customers": (AML_RISK, reports.top_alerted_customers),
    "top_branches_by_value": (BRANCH_PERFORMANCE, reports.top_branches),
}
REPORTED_MARTS = tuple(dict.fromkeys(mart for mart, _ in REPORTS.values()))


def build_analytics_layer(lake: Lakehouse, gold_tables: MartTables) -> None:
    """Rebuild and overwrite all standard reports from the same marts. The largest mart is scanned only once."""

    def write_reports(mart: Mart) -> None:
        df = gold_tables[mart]
        if mart is TRANSACTION_ANALYTICS:
            df = materialise(reports.summarise_transactions(df), "transaction-summary")
        builders = {
            name: builder
            for name, (source_mart, builder) in REPORTS.items()
            if source_mart is mart
        }
        map_concurrently(
            lake.spark,
            lambda name: lake.table("analytics", name).replace(builders[name](df)),
            builders,
        )

    with releasing_scratch(lake.spark):
        map_concurrently(lake.spark, write_reports, REPORTED_MARTS)
