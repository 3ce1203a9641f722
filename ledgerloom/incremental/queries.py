"""Incremental jobs that run against a directory of raw extracts.

Each job first seeds its initial tables in a fresh lakehouse. Single-table loads and merges run twice, so
their output also demonstrates that they are idempotent.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from ledgerloom.analytics.layer import build_analytics_layer
from ledgerloom.entities import CUSTOMERS, TRANSACTIONS
from ledgerloom.execution import map_concurrently
from ledgerloom.gold.layer import (
    CUSTOMER_360,
    MARTS,
    Mart,
    MartTables,
    read_gold,
    store_mart,
)
from ledgerloom.incremental import batches
from ledgerloom.operators.keys import (
    DuplicateKeyError,
    find_duplicate_keys,
    require_unique,
)
from ledgerloom.operators.merge import null_safe_join, upsert
from ledgerloom.silver.layer import read_silver, store_all_silver, store_silver
from ledgerloom.silver.records import read_trusted
from ledgerloom.sources.delivery_lines import parse_lines
from ledgerloom.sources.extracts import (
    read_batches,
    read_customer_updates,
    read_extract,
    read_extracts,
    read_file_lines,
    read_processed_batches,
)
from ledgerloom.sources.tables import Lakehouse, Table

NUM_RUNS = 2


def _init_lake_with_control_table(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.fresh(spark)
    batches.control_table(lake).replace(read_processed_batches(spark, data_dir))
    return lake


def _store_marts(lake: Lakehouse, data_dir: str, marts: tuple[Mart, ...]) -> MartTables:
    """Write ``marts`` and their upstream silver tables."""
    entities = tuple(dict.fromkeys(entity for mart in marts for entity in mart.inputs))
    store_all_silver(lake, read_extracts(lake.spark, data_dir, entities))
    map_concurrently(
        lake.spark,
        lambda mart: store_mart(lake, mart, read_silver(lake, mart.inputs)),
        marts,
    )
    return read_gold(lake, marts)


def batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered batches with their load times and sizes, flagging the latest and the pending ones."""
    return batches.build_batch_inventory(
        read_batches(spark, data_dir), read_processed_batches(spark, data_dir)
    )


def incremental_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches missing from the control table, mark them as processed, and return the loaded rows."""
    lake = _init_lake_with_control_table(spark, data_dir)
    target = lake.table("bronze", "new_transactions")
    for _ in range(NUM_RUNS):
        batches.load_pending(
            read_batches(spark, data_dir), batches.control_table(lake), target
        )
    return target.read()


def incremental_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the data write and the control table update, rerun, and audit both tables."""
    lake = _init_lake_with_control_table(spark, data_dir)
    control = batches.control_table(lake)
    target = lake.table("bronze", "new_transactions")

    def append_then_fail(pending: batches.PendingBatches) -> None:
        pending.append_once(target, pending.rows)
        raise InterruptedError("Stopped before the batches were marked")

    with suppress(InterruptedError):
        batches.process_pending(
            read_batches(spark, data_dir), control, append_then_fail
        )
    batches.load_pending(read_batches(spark, data_dir), control, target)
    return batches.audit_batch_loads(target.read(), control.read())


def new_batch_registration(
    spark: SparkSession, data_dir: str, batch_id: str = "BATCH_032"
) -> DataFrame:
    """Register the delivered files' valid lines as a new batch and return record and load counts per batch."""
    table = Lakehouse.fresh(spark).table("bronze", "transaction_batches")
    table.replace(read_batches(spark, data_dir))
    valid_df, _ = parse_lines(read_file_lines(spark, data_dir))
    for _ in range(NUM_RUNS):
        batches.register_batch(table, valid_df.drop("source_file"), batch_id)
    return (
        table.read()
        .groupBy("batch_id")
        .agg(
            count("*").alias("record_count"),
            count_distinct("ingestion_timestamp").alias("load_count"),
        )
    )


def control_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the control table to one row per processed batch."""
    return batches.compact_control(
        batches.control_table(_init_lake_with_control_table(spark, data_dir))
    )
