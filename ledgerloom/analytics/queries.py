"""Reports, estimates and models that run on a directory of raw extracts.

Each query builds only the part of a mart that it needs and reads only the required extracts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import estimates, reports
from ledgerloom.analytics.clusters import cluster_customers_by_behaviour
from ledgerloom.analytics.forecast import forecast_daily_volume
from ledgerloom.analytics.layer import REPORTED_MARTS, REPORTS, build_analytics_layer
from ledgerloom.entities import (
    ACCOUNTS,
    ALERTS,
    BRANCHES,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
)
from ledgerloom.gold import marts
from ledgerloom.gold.layer import read_gold, store_marts
from ledgerloom.quality.profiles import row_counts
from ledgerloom.silver.records import read_trusted, snapshot_trusted
from ledgerloom.sources.extracts import read_extract, read_extracts
from ledgerloom.sources.tables import Lakehouse

ACTIVITY_TIERS = reports.TierThresholds(high=30, medium=10)
VALUE_TIERS = reports.TierThresholds(high=10_000, medium=2_000)


def _read_trusted_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    return [read_trusted(spark, data_dir, entity) for entity in entities]


def _transaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.transaction_facts(read_trusted(spark, data_dir, TRANSACTIONS))


def _merchant_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.merchant_facts(
        *_read_trusted_tables(spark, data_dir, TRANSACTIONS, MERCHANTS)
    )


def _customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.with_customer_activity(
        *_read_trusted_tables(spark, data_dir, CUSTOMERS, TRANSACTIONS)
    )


def _customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_360(
        *_read_trusted_tables(spark, data_dir, CUSTOMERS, ACCOUNTS, TRANSACTIONS)
    )


def analytics_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fifteen standard reports to a new lakehouse and return their row counts."""
    lake = Lakehouse.fresh(spark)
    store_marts(lake, snapshot_trusted(spark, data_dir), REPORTED_MARTS)
    build_analytics_layer(lake, read_gold(lake, REPORTED_MARTS))
    return row_counts(lake, {"analytics": REPORTS}).drop("layer")


def transaction_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, total amount and average amount by status."""
    return reports.by_transaction_status(_transaction_facts(spark, data_dir))


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and successful amount by channel."""
    return reports.by_channel(_transaction_facts(spark, data_dir))


def transaction_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and successful amount by transaction type."""
    return reports.by_transaction_type(_transaction_facts(spark, data_dir))


def monthly_transaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and successful amount by month, with a separate row for null timestamps."""
    return reports.by_month(_transaction_facts(spark, data_dir))


def transaction_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall transaction success rate."""
    return reports.success_rate(_transaction_facts(spark, data_dir))


def suspect_amount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise null and negative amounts by transaction type and status."""
    return reports.summarise_suspect_amounts(_transaction_facts(spark, data_dir))


def merchant_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and successful amount by merchant category."""
    return reports.by_merchant_category(_merchant_facts(spark, data_dir))


def financial_risk_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions with negative amounts, null amounts and unmapped merchants by status."""
    return reports.financial_risk(_merchant_facts(spark, data_dir))


def unmapped_merchant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount that would be lost by dropping transactions with unmapped merchants."""
    return reports.unmapped_merchant_impact(_merchant_facts(spark, data_dir))


def customer_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account count, transaction count and amount by customer segment."""
    return reports.by_customer_segment(_customer_360(spark, data_dir))


def customer_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and amount by customer risk rating."""
    return reports.by_customer_risk(_customer_activity(spark, data_dir))


def top_customers_by_value(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_N
) -> DataFrame:
    """Return the top customers by total successful transaction amount."""
    return reports.top_customers(_customer_activity(spark, data_dir), count)


def customer_rates_and_tiers(
    spark: SparkSession,
    data_dir: str,
    activity: reports.TierThresholds = ACTIVITY_TIERS,
    value: reports.TierThresholds = VALUE_TIERS,
) -> DataFrame:
    """Return each customer's success rate, account activity rate, activity tier and value tier."""
    return reports.compute_rates_and_tiers(
        _customer_360(spark, data_dir), activity, value
    )


def top_branches_by_value(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_N
) -> DataFrame:
    """Return the top branches by total successful transaction amount."""
    branches = marts.branch_performance(
        *_read_trusted_tables(spark, data_dir, BRANCHES, ACCOUNTS, TRANSACTIONS)
    )
    return reports.top_branches(branches, count)


def account_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account count and successful transaction amount by account status."""
    return reports.by_account_status(
        marts.account_analytics(
            *_read_trusted_tables(spark, data_dir, ACCOUNTS, TRANSACTIONS)
        )
    )


def alert_severity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, high-priority and high-risk-party alert counts by severity."""
    alerts = marts.flagged_alerts(
        *_read_trusted_tables(
            spark, data_dir, ALERTS, TRANSACTIONS, CUSTOMERS, MERCHANTS
        )
    )
    return reports.by_severity(alerts)


def alert_case_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by case status, including null statuses."""
    return reports.by_case_status(read_trusted(spark, data_dir, ALERTS))


def alerts_by_severity_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by severity and case status."""
    return reports.by_severity_and_case_status(read_trusted(spark, data_dir, ALERTS))


def top_alerted_high_risk_customers(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_N
) -> DataFrame:
    """Return the high-risk customers with the most alerts and their total flagged transaction amounts."""
    alerts = marts.alert_context(
        *_read_trusted_tables(spark, data_dir, ALERTS, TRANSACTIONS, CUSTOMERS)
    )
    return reports.top_alerted_customers(alerts, count)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every id column in the raw tables."""
    return estimates.estimate_id_cardinality(read_extracts(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of successful amounts by transaction type and currency."""
    return estimates.estimate_amount_quantiles(
        read_trusted(spark, data_dir, TRANSACTIONS)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active customers and accounts per channel."""
    return estimates.active_customers(read_trusted(spark, data_dir, TRANSACTIONS))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the customer, account and merchant keys that each occur in at least ``share`` of the raw transactions."""
    foreign_keys = [parent.key for parent in TRANSACTIONS.parents]
    return estimates.find_heavy_hitters(
        read_extract(spark, data_dir, TRANSACTIONS), foreign_keys, share
    )


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster customers by transaction frequency and average amount."""
    return cluster_customers_by_behaviour(
        _customer_activity(spark, data_dir), num_clusters
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2024, 12, 31),
    tolerance: float = 0.5,
) -> DataFrame:
    """Return forecast and actual daily volume per source system, flagging anomalous days."""
    return forecast_daily_volume(
        read_trusted(spark, data_dir, TRANSACTIONS), first_day, last_day, tolerance
    )
