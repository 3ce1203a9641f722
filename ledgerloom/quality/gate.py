"""The transaction quality gate: reject invalid rows and decide whether a table can be promoted to gold.

A null id, an invalid status or a duplicate id is critical. A null amount only produces a warning,
since the transaction still happened.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    current_timestamp,
    desc,
    expr,
    lag,
    lit,
    when,
)

from ledgerloom.functions.measures import STATUS_COUNTS, percentage
from ledgerloom.operators.keys import count_distinct_keys

# Critical row-level rules in order of precedence, mapping each rejection reason to its violation predicate.
ROW_RULES = {
    "NULL_TRANSACTION_ID": "transaction_id IS NULL",
    "NULL_CUSTOMER_ID": "customer_id IS NULL",
    "NULL_ACCOUNT_ID": "account_id IS NULL",
    "INVALID_STATUS": f"status IS NULL OR status NOT IN {tuple(STATUS_COUNTS)}",
}
CRITICAL_METRICS = (
    *(reason.lower() for reason in ROW_RULES),
    "duplicate_transaction_ids",
)


def _rejection_reason() -> Column:
    return coalesce(
        *(when(expr(predicate), reason) for reason, predicate in ROW_RULES.items())
    )


def split_valid(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split standardised transactions into valid and rejected rows using the row-level rules.

    Rejected rows get their first ``rejection_reason`` and a ``quarantined_at`` timestamp. They are sparse
    across partitions, so they are rebalanced to avoid writing a small file per task.
    """
    reason = _rejection_reason()
    rejected_df = transactions.filter(reason.isNotNull()).withColumns(
        {"rejection_reason": reason, "quarantined_at": current_timestamp()}
    )
    return transactions.filter(reason.isNull()), rejected_df.hint("rebalance")


def _evaluate_gate_by_group(
    transactions: DataFrame, group_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    distinct_id_count = (
        count_distinct("transaction_id")
        if group_columns
        else count_distinct_keys(transactions, "transaction_id")
    )
    metrics = transactions.groupBy(*group_columns).agg(
        *extra_aggs,
        expr("count(*) AS total_records"),
        *(
            expr(f"sum(int({predicate})) AS {reason.lower()}")
            for reason, predicate in ROW_RULES.items()
        ),
        expr("sum(int(amount IS NULL)) AS null_amount"),
        (count("*") - distinct_id_count).alias("duplicate_transaction_ids"),
    )
    pass_condition = " AND ".join(f"{metric} = 0" for metric in CRITICAL_METRICS)
    return metrics.selectExpr(
        "*",
        f"IF({pass_condition}, 'PASS', 'FAIL') AS gate_status",
        "IF(null_amount = 0, 'PASS', 'WARNING') AS amount_quality_status",
    )


def evaluate_gate(transactions: DataFrame) -> DataFrame:
    """Return one row with the gate's metrics and status. An empty table fails, as there is nothing to validate."""
    return _evaluate_gate_by_group(transactions, []).selectExpr(
        "current_timestamp() AS check_timestamp", "*"
    )


def evaluate_batches(batches: DataFrame, tolerance_pct: float) -> DataFrame:
    """Evaluate the gate for each standardised batch and compare its row count with the previously loaded batch.

    The unpartitioned window sorts one summary row per batch, not the transactions.
    """
    batch_metrics = _evaluate_gate_by_group(
        batches, ["batch_id"], F.min("ingestion_timestamp").alias("first_loaded_at")
    )
    previous_count = lag("total_records").over(
        Window.orderBy("first_loaded_at", "batch_id")
    )
    return (
        batch_metrics.drop(*(reason.lower() for reason in ROW_RULES))
        .withColumn("previous_records", previous_count)
        .withColumn(
            "change_pct",
            expr("100 * (total_records - previous_records) / previous_records"),
        )
        .withColumn(
            "is_unexpected", coalesce(F.abs("change_pct") > tolerance_pct, lit(False))
        )
    )


def source_scorecard(transactions: DataFrame) -> DataFrame:
    """Count quality issues in standardised rows per source system, ordered by rejected records descending."""
    return (
        transactions.groupBy("source_system")
        .agg(
            count("*").alias("total_records"),
            expr("count_if(transaction_timestamp IS NULL) AS undated_records"),
            expr("count_if(amount IS NULL) AS null_amounts"),
            expr("count_if(amount < 0) AS negative_amounts"),
            count(_rejection_reason()).alias("rejected_records"),
        )
        .withColumn("rejected_pct", percentage("rejected_records", "total_records"))
        .orderBy(desc("rejected_records"), "source_system")
    )
