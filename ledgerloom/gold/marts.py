"""Transformations that build the five business marts from silver tables, and their shared helpers.

Each mart has exactly one row per record of one silver table. Facts are aggregated before joining to a
dimension, and lookups are left joins, so an orphaned foreign key never drops or duplicates a row.

Marts that are built together can share the output of `preaggregate_activity` through ``activity``.
This avoids repeated aggregation and does not change their results.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from ledgerloom.entities import ACCOUNTS, BRANCHES, CUSTOMERS
from ledgerloom.execution import fits_broadcast, materialise
from ledgerloom.functions.measures import (
    STATUS_COUNTS,
    count_with_status,
    flag,
    is_high,
    mean_amount,
    coalesce_zero,
    successful_amount,
)
from ledgerloom.operators.joins import (
    skew_aware_join,
    join_lookup_groups,
    meets_avg_key_frequency,
)
from ledgerloom.operators.sieve import prefilter_by_key

ACTIVITY_KEYS = ("account_id", "customer_id")
TRANSACTION_LABELS = (
    "transaction_type",
    "channel",
    "currency",
    "status",
    "source_system",
)

TRANSACTION_ANALYTICS_COLUMNS = """
    transaction_id transaction_timestamp
    customer_id customer_name customer_segment customer_risk_rating customer_city customer_state
    account_id account_type account_status
    merchant_id merchant_name merchant_category merchant_risk_rating
    transaction_type channel amount currency transaction_status source_system
    is_successful is_negative_amount is_unmapped_merchant
""".split()

AML_RISK_COLUMNS = """
    alert_id alert_timestamp alert_type severity case_status investigator
    customer_id customer_name customer_segment customer_risk_rating kyc_status city state
    transaction_id transaction_timestamp transaction_amount currency transaction_type channel transaction_status
    account_id account_type account_status
    merchant_id merchant_name merchant_category merchant_risk_rating
    is_high_priority involves_high_risk_party
""".split()


def customer_360(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Return one row per customer with account and transaction metrics."""
    account_counts = account_metrics(accounts, "customer_id").drop("closed_accounts")
    with_accounts = customers.select(CUSTOMERS.columns).join(
        account_counts, "customer_id", "left"
    )
    with_accounts = with_accounts.fillna(0, ["total_accounts", "active_accounts"])
    return with_customer_activity(with_accounts, transactions, activity)


def account_analytics(
    accounts: DataFrame, transactions: DataFrame, activity: DataFrame | None = None
) -> DataFrame:
    """Return one row per account with transaction counts by status, successful amounts and last activity."""
    count_columns = [
        f"{prefix}_transactions"
        for prefix in ("total", "successful", "failed", "reversed", "pending")
    ]
    return (
        accounts.join(
            _aggregate_metrics_by("account_id", transactions, activity),
            "account_id",
            "left",
        )
        .select(
            *ACCOUNTS.columns,
            *(coalesce_zero(column).alias(column) for column in count_columns),
            coalesce_zero("amount_sum").alias("successful_transaction_amount"),
            mean_amount("amount_sum", "amount_count").alias(
                "average_successful_transaction_amount"
            ),
            "last_transaction_timestamp",
        )
        .withColumnRenamed("status", "account_status")
    )


def branch_performance(
    branches: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Return one row per branch with account counts, transaction counts and successful amounts."""
    additive_metrics = (
        "total_transactions",
        "successful_transactions",
        "amount_sum",
        "amount_count",
    )
    branch_totals = (
        _aggregate_metrics_by("account_id", transactions, activity)
        .join(accounts.select("account_id", "branch_id"), "account_id")
        .groupBy("branch_id")
        .agg(*(F.sum(metric).alias(metric) for metric in additive_metrics))
    )
    count_columns = (
        "total_accounts",
        "active_accounts",
        "closed_accounts",
        "total_transactions",
        "successful_transactions",
    )
    return (
        branches.join(account_metrics(accounts, "branch_id"), "branch_id", "left")
        .join(branch_totals, "branch_id", "left")
        .select(
            *BRANCHES.columns,
            *(coalesce_zero(column).alias(column) for column in count_columns),
            coalesce_zero("amount_sum")
            .cast("decimal(28,2)")
            .alias("successful_transaction_amount"),
            mean_amount("amount_sum", "amount_count").alias(
                "average_successful_transaction_amount"
            ),
        )
    )


def transaction_analytics(
    transactions: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Enrich each transaction with customer, account and merchant details and three data quality flags."""
    account_customer_lookups = {
        "account_id": _account_details(accounts),
        "customer_id": _customer_details(customers),
    }
    merchant_lookup = {"merchant_id": _merchant_details(merchants)}
    key_counts = (
        None
        if activity is None
        else activity.select(*account_customer_lookups, "total_transactions")
    )
    enriched_df = join_lookup_groups(
        transactions,
        merchant_lookup,
        account_customer_lookups,
        row_id="transaction_id",
        keys_from=transactions,
        counted=key_counts,
        labels=TRANSACTION_LABELS,
    )
    result_df = _with_flags(enriched_df).withColumnsRenamed(
        {"city": "customer_city", "state": "customer_state"}
    )
    return result_df.select(TRANSACTION_ANALYTICS_COLUMNS)


def aml_risk(
    alerts: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Enrich each alert with its customer, its transaction and that transaction's account and merchant."""
    transaction_lookups = {
        "account_id": _account_details(accounts),
        "merchant_id": _merchant_details(merchants),
    }
    return _with_alert_flags(
        _enrich_alerts(alerts, transactions, customers, transaction_lookups)
    ).select(AML_RISK_COLUMNS)


def account_metrics(accounts: DataFrame, key: str) -> DataFrame:
    """Count total, active and closed accounts per ``key``."""
    return accounts.groupBy(key).agg(
        count("account_id").alias("total_accounts"),
        count_with_status("account_id", "ACTIVE").alias("active_accounts"),
        count_with_status("account_id", "CLOSED").alias("closed_accounts"),
    )


def transaction_metrics(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys``: counts by status, sum and count of successful amounts, and latest timestamp."""
    return transactions.groupBy(*keys).agg(
        count("transaction_id").alias("total_transactions"),
        *(
            count_with_status("transaction_id", status).alias(name)
            for status, name in STATUS_COUNTS.items()
        ),
        F.sum(successful_amount()).alias("amount_sum"),
        count(successful_amount()).alias("amount_count"),
        F.max("transaction_timestamp").alias("last_transaction_timestamp"),
    )


def preaggregate_activity(transactions: DataFrame) -> DataFrame | None:
    """Materialise `transaction_metrics` per account and customer for several marts to roll up.

    Returns None when it is not worth the cost: the transactions fit in a broadcast, or key pairs rarely repeat.
    """
    if fits_broadcast(transactions) or not meets_avg_key_frequency(
        transactions, ACTIVITY_KEYS
    ):
        return None
    return materialise(transaction_metrics(transactions, *ACTIVITY_KEYS), "activity")


def with_customer_activity(
    customers: DataFrame, transactions: DataFrame, activity: DataFrame | None = None
) -> DataFrame:
    """Add the four `customer_360` transaction metrics to ``customers``."""
    return customers.join(
        _aggregate_metrics_by("customer_id", transactions, activity),
        "customer_id",
        "left",
    ).select(
        *customers.columns,
        coalesce_zero("total_transactions").alias("total_transactions"),
        coalesce_zero("successful_transactions").alias("successful_transactions"),
        coalesce_zero("amount_sum").alias("total_transaction_amount"),
        mean_amount("amount_sum", "amount_count").alias("average_transaction_amount"),
    )


def transaction_facts(transactions: DataFrame) -> DataFrame:
    """Compute the `transaction_analytics` columns that require no joins."""
    return transactions.withColumns(
        {
            "is_successful": flag(col("status") == "SUCCESS"),
            "is_negative_amount": flag(col("amount") < 0),
        }
    ).withColumnRenamed("status", "transaction_status")


def merchant_facts(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute `transaction_analytics` without the customer and account joins."""
    return _with_flags(_with_merchant(transactions, merchants))


def alert_context(
    alerts: DataFrame, transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the `aml_risk` alert details without the account and merchant joins or the flags."""
    return _enrich_alerts(alerts, transactions, customers, {})


def flagged_alerts(
    alerts: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Compute `aml_risk`, including both flags, without the account join."""
    transaction_lookups = {"merchant_id": _merchant_details(merchants)}
    return _with_alert_flags(
        _enrich_alerts(alerts, transactions, customers, transaction_lookups)
    )


def _aggregate_metrics_by(
    key: str, transactions: DataFrame, activity: DataFrame | None
) -> DataFrame:
    """Compute `transaction_metrics` for one of the `ACTIVITY_KEYS`, rolling up ``activity`` if provided."""
    if activity is None:
        return transaction_metrics(transactions, key)
    ts_column = "last_transaction_timestamp"
    additive_dtypes = activity.drop(*ACTIVITY_KEYS, ts_column).dtypes
    return activity.groupBy(key).agg(
        *(F.sum(metric).cast(dtype).alias(metric) for metric, dtype in additive_dtypes),
        F.max(ts_column).alias(ts_column),
    )


def _with_merchant(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left join merchant details. If they are too large to broadcast, shuffle only rows with a merchant ID."""
    details = _merchant_details(merchants)
    if fits_broadcast(details):
        return transactions.join(broadcast(details), "merchant_id", "left")
    joined_df = skew_aware_join(
        transactions.dropna(subset="merchant_id"),
        {"merchant_id": details},
        row_id="transaction_id",
    )
    return joined_df.unionByName(
        transactions.filter("merchant_id IS NULL"), allowMissingColumns=True
    )


def _with_flags(rows: DataFrame) -> DataFrame:
    """Add the transaction flags. A null ``merchant_id`` does not count as an unmapped merchant."""
    is_unmapped = expr("merchant_id IS NOT NULL AND is_known_merchant IS NULL")
    return transaction_facts(rows).withColumn("is_unmapped_merchant", flag(is_unmapped))


def _enrich_alerts(
    alerts: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    transaction_lookups: Mapping[str, DataFrame],
) -> DataFrame:
    """Join alerts to transaction and customer details, using the alert's own ``customer_id``.

    ``transaction_lookups`` are joined once per alerted transaction.
    """
    candidates = prefilter_by_key(transactions, alerts, "transaction_id")
    alerted_df = candidates.join(
        alerts.select("transaction_id").distinct(), "transaction_id", "left_semi"
    ).selectExpr(
        "transaction_id",
        "transaction_timestamp",
        "amount AS transaction_amount",
        "currency",
        "transaction_type",
        "channel",
        "status AS transaction_status",
        "account_id",
        "merchant_id",
    )
    lookups = {
        "customer_id": _customer_details(customers),
        "transaction_id": skew_aware_join(
            alerted_df,
            transaction_lookups,
            row_id="transaction_id",
            measured_on=transactions,
        ),
    }
    return skew_aware_join(alerts, lookups, row_id="alert_id")


def _with_alert_flags(alerts: DataFrame) -> DataFrame:
    return alerts.withColumns(
        {
            "is_high_priority": flag(is_high("severity")),
            "involves_high_risk_party": flag(
                is_high("customer_risk_rating") | is_high("merchant_risk_rating")
            ),
        }
    )


def _customer_details(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "customer_id",
        "concat(first_name, ' ', last_name) AS customer_name",
        "customer_segment",
        "risk_rating AS customer_risk_rating",
        "kyc_status",
        "city",
        "state",
    )


def _account_details(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr("account_id", "account_type", "status AS account_status")


def _merchant_details(merchants: DataFrame) -> DataFrame:
    return merchants.selectExpr(
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "risk_rating AS merchant_risk_rating",
        "true AS is_known_merchant",
    )
