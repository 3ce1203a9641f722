"""Incremental batch loading, with a control table that tracks processed batches.

A batch is marked as processed only after its rows are written. If a job fails between the two steps, the
next run reprocesses the batch, so writes must be idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from ledgerloom.execution import cached
from ledgerloom.operators.joins import skew_aware_join
from ledgerloom.sources.tables import Lakehouse, Table

# Composite key of a load. A batch may arrive in multiple loads.
LOAD_COLUMNS = ["batch_id", "ingestion_timestamp"]


def control_table(lake: Lakehouse) -> Table:
    """Return the control table, which records ``batch_id`` and ``processed_at`` for processed batches."""
    return lake.table("control", "processed_batches")


@dataclass(frozen=True)
class PendingBatches:
    """The ``batch_ids`` and ``rows`` of all unprocessed batches, and a range predicate (``span``) covering their IDs."""

    batch_ids: DataFrame
    rows: DataFrame
    span: Column

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, derived from these batches, skipping loads already written by an interrupted run."""
        if not table.exists():
            table.append(df)
            return
        with cached(
            table.read().filter(self.span).select(LOAD_COLUMNS).distinct()
        ) as existing_loads:
            table.append(df.join(existing_loads, LOAD_COLUMNS, "left_anti"))


def get_unprocessed_rows(batches: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the rows whose ``batch_id`` is not in ``processed``."""
    return _join_on_batch_id(batches, processed, "left_anti")


def _join_on_batch_id(batches: DataFrame, batch_ids: DataFrame, how: str) -> DataFrame:
    joined_df = skew_aware_join(
        batches,
        {"batch_id": batch_ids.select("batch_id")},
        how,
        row_id="transaction_id",
    )
    return joined_df.select(batches.columns)


def process_pending(
    batches: DataFrame, control: Table, write_batches: Callable[[PendingBatches], None]
) -> None:
    """Call ``write_batches`` on the batches missing from ``control``, if any, then mark them as processed.

    The pending ID range is pushed down to the scan to skip files from older batches.
    """
    source_ids = batches.select("batch_id").distinct()
    pending_ids = (
        source_ids.join(control.read(), "batch_id", "left_anti")
        if control.exists()
        else source_ids
    )
    with cached(pending_ids):
        [(min_id, max_id)] = pending_ids.agg(
            F.min("batch_id"), F.max("batch_id")
        ).collect()
        if min_id is None:
            return
        in_range = col("batch_id").between(min_id, max_id)
        write_batches(
            PendingBatches(
                pending_ids,
                _join_on_batch_id(batches.filter(in_range), pending_ids, "left_semi"),
                in_range,
            )
        )
        control.append(
            pending_ids.withColumn("processed_at", current_timestamp()).hint(
                "rebalance"
            )
        )


def load_pending(batches: DataFrame, control: Table, target: Table) -> None:
    """Append the rows of every unprocessed batch to ``target``, unchanged and exactly once."""
    process_pending(
        batches, control, lambda pending: pending.append_once(target, pending.rows)
    )
    if not target.exists():
        target.replace(batches.limit(0))


def register_batch(table: Table, df: DataFrame, batch_id: str) -> bool:
    """Append ``df`` with ``batch_id`` and the current timestamp. Skip it and return False if the ID already exists."""
    if (
        table.exists()
        and not table.read().filter(col("batch_id") == batch_id).isEmpty()
    ):
        return False
    table.append(
        df.withColumns(
            {"ingestion_timestamp": current_timestamp(), "batch_id": lit(batch_id)}
        )
    )
    return True


def compact_control(control: Table) -> DataFrame:
    """Deduplicate the control table, keeping the latest ``processed_at`` per batch, and return it."""
    return control.replace(
        control.read()
        .groupBy("batch_id")
        .agg(F.max("processed_at").alias("processed_at"))
    )


def build_batch_inventory(batches: DataFrame, processed: DataFrame) -> DataFrame:
    """Return one row per load with its record count and ``is_processed`` and ``is_latest`` flags."""
    loads = batches.groupBy(LOAD_COLUMNS).agg(count("*").alias("record_count"))
    processed_ids = (
        processed.select("batch_id").distinct().withColumn("is_processed", lit(True))
    )
    latest_timestamp = batches.agg(F.max("ingestion_timestamp")).scalar()
    return (
        loads.join(processed_ids, "batch_id", "left")
        .fillna(False, "is_processed")
        .withColumn("is_latest", col("ingestion_timestamp") == latest_timestamp)
    )


def audit_batch_loads(target: DataFrame, control: DataFrame) -> DataFrame:
    """Count the target rows and control entries for each batch in the control table."""
    target_counts = target.groupBy("batch_id").agg(count("*").alias("loaded_rows"))
    control_counts = control.groupBy("batch_id").agg(count("*").alias("control_rows"))
    return target_counts.join(control_counts, "batch_id", "right").fillna(
        0, "loaded_rows"
    )
