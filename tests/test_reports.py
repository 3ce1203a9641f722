"""Tests for report sort order, parameters and query plans, which unordered row comparisons do not cover."""

import pytest

from ledgerloom.analytics import queries, reports
from ledgerloom.catalogue import QUERIES
from ledgerloom.entities import TRANSACTIONS
from ledgerloom.gold.marts import transaction_facts
from ledgerloom.silver.records import standardise
from tests.support import bag, make_df, get_physical_plan

DESCENDING_SORT_COLUMNS = {
    "transaction_status_report": "transaction_count",
    "channel_report": "transaction_count",
    "transaction_type_report": "successful_amount",
    "merchant_category_report": "successful_transaction_amount",
    "financial_risk_by_status": "transaction_count",
    "customer_segment_report": "total_transaction_amount",
    "customer_risk_report": "total_transaction_amount",
    "top_customers_by_value": "total_transaction_amount",
    "top_branches_by_value": "successful_transaction_amount",
    "alert_case_status_report": "alert_count",
    "top_alerted_high_risk_customers": "alert_count",
}


@pytest.mark.parametrize("name", DESCENDING_SORT_COLUMNS)
def test_report_is_sorted_descending(spark, odd_dir, name):
    values = [
        row[DESCENDING_SORT_COLUMNS[name]]
        for row in QUERIES[name](spark, odd_dir).collect()
    ]
    assert len(values) > 2
    assert values == sorted(values, reverse=True)


def test_alert_report_is_sorted_by_descending_severity(spark, odd_dir):
    severities = [
        row.severity for row in queries.alert_severity_report(spark, odd_dir).collect()
    ]
    assert severities[:4] == ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def test_monthly_trend_is_sorted_ascending_with_nulls_last(spark, odd_dir):
    *dated, undated = [
        row.transaction_month
        for row in queries.monthly_transaction_trend(spark, odd_dir).collect()
    ]
    assert dated == sorted(dated)
    assert undated is None


def test_top_n_limit_is_configurable(spark, odd_dir):
    top_three = queries.top_branches_by_value(spark, odd_dir, count=3).collect()
    assert top_three == queries.top_branches_by_value(spark, odd_dir).collect()[:3]


def test_successful_amount_is_null_only_if_all_rows_are_successful_with_null_amounts(
    spark,
):
    df = make_df(
        spark,
        TRANSACTIONS.raw_schema,
        {"channel": "APP", "status": "SUCCESS"},
        {"channel": "WEB", "status": "SUCCESS"},
        {"channel": "WEB", "status": "FAILED", "amount": 9.0},
    )
    report_df = reports.by_channel(transaction_facts(standardise(df, TRANSACTIONS)))
    assert bag(report_df) == bag([("APP", 1, None, None), ("WEB", 2, 0, None)])


def test_report_prunes_columns_when_reading_stored_mart(spark, odd_dir):
    plan = get_physical_plan(
        reports.success_rate(QUERIES["gold_transaction_analytics"](spark, odd_dir))
    )
    assert "ReadSchema: struct<is_successful:int>" in plan
