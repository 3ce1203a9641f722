"""Business reports. Each takes one mart, or any DataFrame with the required mart columns.

Null categories are reported as separate groups. Amounts are summed as is: negatives are included,
nulls are not treated as zero, and currencies are not converted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    when,
)

from ledgerloom.functions import utc
from ledgerloom.functions.measures import flag, is_high, mean_amount, percentage

TOP_N = 20
# Standard alert severities, from most to least severe.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


def summarise_transactions(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate the transaction mart in one scan to the dimensions and measures of its eight standard reports.

    Each of those reports accepts this summary in place of the mart.
    """
    dimensions = "transaction_month transaction_status channel transaction_type merchant_category".split()
    measures = ("transactions", "priced", "amount", "is_negative_amount")
    return (
        _ensure_summary(transactions)
        .groupBy(*dimensions, "is_successful", "is_unmapped_merchant")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def _ensure_summary(transactions: DataFrame) -> DataFrame:
    """Add the summary columns to transaction-level rows, or return an existing summary unchanged."""
    if "priced" in transactions.columns:
        return transactions
    month = utc.month_start("transaction_timestamp")
    return transactions.withColumns(
        {
            "transaction_month": month,
            "transactions": lit(1),
            "priced": flag(isnotnull("amount")),
        }
    )


def _count() -> Column:
    return F.sum("transactions").alias("transaction_count")


def _sum_amount(amount_expr: str = "amount") -> Column:
    return expr(f"CAST(sum({amount_expr}) AS DECIMAL(28, 2))")


def _successful_value() -> Column:
    """Sum successful amounts. Other rows add 0, so the sum is null only if all rows succeeded with null amounts."""
    return _sum_amount("IF(is_successful = 1, amount, 0)")


def _aggregate_volume_and_value(
    transactions: DataFrame, group_column: str, value_alias: str
) -> DataFrame:
    return (
        _ensure_summary(transactions)
        .groupBy(group_column)
        .agg(
            _count(),
            _successful_value().alias(value_alias),
            expr("sum(is_successful * priced) AS priced"),
        )
        .withColumn("average_successful_amount", mean_amount(value_alias, "priced"))
        .drop("priced")
    )


def by_transaction_status(transactions: DataFrame) -> DataFrame:
    """Return transaction count, total amount and average amount per status, highest count first."""
    return (
        _ensure_summary(transactions)
        .groupBy("transaction_status")
        .agg(
            _count(),
            _sum_amount().alias("total_amount"),
            F.sum("priced").alias("priced"),
        )
        .withColumn("average_amount", mean_amount("total_amount", "priced"))
        .drop("priced")
        .orderBy(desc("transaction_count"), "transaction_status")
    )


def by_channel(transactions: DataFrame) -> DataFrame:
    """Return transaction count and successful amount per channel, highest count first."""
    report_df = _aggregate_volume_and_value(
        transactions, "channel", "successful_transaction_amount"
    )
    return report_df.orderBy(desc("transaction_count"), "channel")


def by_transaction_type(transactions: DataFrame) -> DataFrame:
    """Return transaction count and successful amount per transaction type, highest amount first."""
    report_df = _aggregate_volume_and_value(
        transactions, "transaction_type", "successful_amount"
    )
    return report_df.orderBy(desc("successful_amount"), "transaction_type")


def by_month(transactions: DataFrame) -> DataFrame:
    """Return transaction count and successful amount per UTC month, oldest first with nulls last."""
    report_df = _aggregate_volume_and_value(
        transactions, "transaction_month", "successful_transaction_amount"
    )
    return report_df.orderBy(asc_nulls_last("transaction_month"))


def by_merchant_category(transactions: DataFrame) -> DataFrame:
    """Return transaction count and successful amount per non-null merchant category, highest amount first."""
    categorised_df = transactions.filter("merchant_category IS NOT NULL")
    report_df = _aggregate_volume_and_value(
        categorised_df, "merchant_category", "successful_transaction_amount"
    )
    return report_df.orderBy(desc("successful_transaction_amount"), "merchant_category")


def success_rate(transactions: DataFrame) -> DataFrame:
    """Return a single row with the overall transaction success rate."""
    totals_df = _ensure_summary(transactions).selectExpr(
        "nvl(sum(transactions), 0) AS total_transactions",
        "sum(is_successful * transactions) AS successful_transactions",
    )
    return totals_df.withColumn(
        "success_rate_pct", percentage("successful_transactions", "total_transactions")
    )


def financial_risk(transactions: DataFrame) -> DataFrame:
    """Count transactions with negative amounts, null amounts and unmapped merchants per status.

    Rows are ordered by total transaction count, highest first.
    """
    return (
        _ensure_summary(transactions)
        .groupBy("transaction_status")
        .agg(
            _count(),
            F.sum("is_negative_amount").alias("negative_amount_transactions"),
            expr("sum(transactions - priced) AS null_amount_transactions"),
            expr(
                "sum(is_unmapped_merchant * transactions) AS unmapped_merchant_transactions"
            ),
        )
        .orderBy(desc("transaction_count"), "transaction_status")
    )


def unmapped_merchant_impact(transactions: DataFrame) -> DataFrame:
    """Compare the count and amount of transactions with unmapped merchants (1) against all others (0)."""
    return (
        _ensure_summary(transactions)
        .groupBy("is_unmapped_merchant")
        .agg(
            _count(),
            _sum_amount().alias("total_transaction_amount"),
            _successful_value().alias("successful_transaction_amount"),
        )
        .orderBy("is_unmapped_merchant")
    )


def summarise_suspect_amounts(transactions: DataFrame) -> DataFrame:
    """Summarise null and negative amounts per transaction type and status to distinguish refunds from data errors."""
    issue = when(isnull("amount"), "NULL_AMOUNT").otherwise("NEGATIVE_AMOUNT")
    return (
        transactions.filter("amount IS NULL OR amount < 0")
        .groupBy(
            issue.alias("issue"),
            "transaction_type",
            col("transaction_status").alias("status"),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("minimum_amount"),
        )
    )


def _aggregate_customer_value(
    customers: DataFrame, group_column: str, sum_columns: tuple[str, ...]
) -> DataFrame:
    """Aggregate customer metrics per group.

    The average is the unweighted mean of per-customer averages, so each customer counts equally regardless of volume.
    """
    return (
        customers.groupBy(group_column)
        .agg(
            F.count("*").alias("customer_count"),
            *(
                F.sum(column).alias(column)
                for column in (*sum_columns, "total_transaction_amount")
            ),
            avg("average_transaction_amount").alias("avg_transaction_amount"),
        )
        .orderBy(desc("total_transaction_amount"), group_column)
    )


def by_customer_segment(customers: DataFrame) -> DataFrame:
    """Return customer, account and transaction counts and total amount per segment, highest amount first."""
    return _aggregate_customer_value(
        customers, "customer_segment", ("total_accounts", "total_transactions")
    )


def by_customer_risk(customers: DataFrame) -> DataFrame:
    """Return customer and transaction counts and total amount per risk rating, highest amount first."""
    return _aggregate_customer_value(customers, "risk_rating", ("total_transactions",))


def top_customers(customers: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top customers by total successful transaction amount."""
    return (
        customers.selectExpr(
            "customer_id",
            "concat_ws(' ', first_name, last_name) AS customer_name",
            "customer_segment",
            "risk_rating AS customer_risk_rating",
            "total_transactions",
            "total_transaction_amount",
            "average_transaction_amount",
        )
        .orderBy(desc("total_transaction_amount"), asc_nulls_last("customer_id"))
        .limit(count)
    )


@dataclass(frozen=True)
class TierThresholds:
    """Inclusive lower bounds of the high and medium tiers. These are internal business rules, not banking standards."""

    high: float
    medium: float

    def of(self, column: str, suffix: str) -> Column:
        """Return the HIGH, MEDIUM or LOW tier label for ``column``, with ``suffix`` appended."""
        value = col(column)
        return (
            when(value >= self.high, f"HIGH_{suffix}")
            .when(value >= self.medium, f"MEDIUM_{suffix}")
            .otherwise(f"LOW_{suffix}")
        )


def compute_rates_and_tiers(
    customers: DataFrame, activity: TierThresholds, value: TierThresholds
) -> DataFrame:
    """Return each customer's success rate, percentage of active accounts, activity tier and value tier."""
    return customers.select(
        "customer_id",
        percentage("successful_transactions", "total_transactions").alias(
            "success_rate_pct"
        ),
        percentage("active_accounts", "total_accounts").alias("account_activity_pct"),
        activity.of("total_transactions", "ACTIVITY").alias("activity_tier"),
        value.of("total_transaction_amount", "VALUE").alias("value_tier"),
    )


def top_branches(branches: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top branches by total successful transaction amount."""
    return (
        branches.drop("branch_type", "closed_accounts")
        .orderBy(desc("successful_transaction_amount"), asc_nulls_last("branch_id"))
        .limit(count)
    )


def by_account_status(accounts: DataFrame) -> DataFrame:
    """Return account count and successful transaction amount per account status."""
    return accounts.groupBy("account_status").agg(
        F.count("*").alias("account_count"),
        F.sum("successful_transaction_amount").alias("transaction_value"),
    )


def by_severity(alerts: DataFrame) -> DataFrame:
    """Return total, high-priority and high-risk-party alert counts per severity, most severe first."""
    severity_rank = nullifzero(array_position(lit(list(SEVERITIES)), col("severity")))
    return (
        alerts.groupBy("severity")
        .agg(
            F.count("*").alias("alert_count"),
            F.sum("is_high_priority").alias("high_priority_alerts"),
            F.sum("involves_high_risk_party").alias("high_risk_party_alerts"),
        )
        .orderBy(severity_rank.asc_nulls_last(), asc_nulls_last("severity"))
    )


def by_case_status(alerts: DataFrame) -> DataFrame:
    """Count alerts per case status, highest count first."""
    report_df = alerts.groupBy("case_status").agg(F.count("*").alias("alert_count"))
    return report_df.orderBy(desc("alert_count"), "case_status")


def by_severity_and_case_status(alerts: DataFrame) -> DataFrame:
    """Count alerts per severity and case status."""
    report_df = alerts.groupBy("severity", "case_status").agg(
        F.count("*").alias("alert_count")
    )
    return report_df.orderBy("severity", "case_status")


def top_alerted_customers(alerts: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the high-risk customers with the most alerts. A transaction's amount is counted once per alert."""
    return (
        alerts.filter(is_high("customer_risk_rating"))
        .groupBy("customer_id", "customer_name", "customer_risk_rating")
        .agg(
            F.count("*").alias("alert_count"),
            F.sum("transaction_amount").alias("flagged_transaction_amount"),
        )
        .orderBy(desc("alert_count"), "customer_id")
        .limit(count)
    )
