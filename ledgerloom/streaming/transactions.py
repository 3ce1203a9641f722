"""Transaction streams. Their output tables are independent of input order, batch boundaries and restarts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    current_timestamp,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.bronze.deliveries import loaded_table, malformed_table, route_lines
from ledgerloom.entities import TRANSACTIONS
from ledgerloom.execution import cached
from ledgerloom.functions import utc
from ledgerloom.functions.measures import coalesce_zero, successful_amount
from ledgerloom.operators.dedup import deduplicate_stream
from ledgerloom.operators.merge import upsert, upsert_by_rank
from ledgerloom.quality.gate import split_valid
from ledgerloom.silver.records import dedup_ranking, standardise
from ledgerloom.sources.delivery_lines import numbered, scan_files
from ledgerloom.sources.tables import Lakehouse, Table
from ledgerloom.streaming.runner import append_all, file_stream_reader, start_stream


def ingest_files(
    lake: Lakehouse, source_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each line of the CSV files arriving under ``source_dir`` to the bronze or quarantine table."""

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with numbered(batch_df) as lines_df:
            append_all(lake, route_lines(lake, lines_df), micro_batch_id)

    return start_stream(
        lake,
        "ingest_files",
        scan_files(file_stream_reader(lake.spark), source_dir),
        write_batch,
        every,
    )


def ingest_summary(lake: Lakehouse) -> DataFrame:
    """Count loaded rows, rejected lines and loaded rows with a null amount for each source file."""
    loaded_df = (
        loaded_table(lake)
        .read()
        .selectExpr("source_file", "true AS is_loaded", "amount IS NULL AS is_unpriced")
    )
    rejected_df = malformed_table(lake).read().selectExpr("file_name", "false", "false")
    return (
        loaded_df.union(rejected_df)
        .groupBy("source_file")
        .agg(
            expr("count_if(is_loaded) AS loaded_rows"),
            expr("count_if(NOT is_loaded) AS rejected_lines"),
            expr("count_if(is_unpriced) AS null_amounts"),
        )
    )


def _gate_tables(lake: Lakehouse) -> tuple[Table, Table]:
    return lake.table("silver", "passed_arrivals"), lake.table("quarantine", "arrivals")


def gate_transactions(
    lake: Lakehouse, raw_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Standardise ``raw_df``, append valid rows to silver and quarantine the rest with a rejection reason."""

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(batch_df):
            append_all(
                lake,
                dict(zip(_gate_tables(lake), split_valid(batch_df))),
                micro_batch_id,
            )

    return start_stream(
        lake, "gate_transactions", standardise(raw_df, TRANSACTIONS), write_batch, every
    )


def gate_summary(lake: Lakehouse) -> DataFrame:
    """Count rows and null amounts for each batch and outcome (PASSED or the rejection reason)."""
    passed_df, rejected_df = (table.read() for table in _gate_tables(lake))
    return (
        passed_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(
            "batch_id", coalesce("rejection_reason", lit("PASSED")).alias("outcome")
        )
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("amount")).alias("null_amount"),
        )
    )


def maintain_silver(
    lake: Lakehouse, raw_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the highest-ranked record for each transaction in ``raw_df`` into the silver table.

    The target table serves as the deduplication state, so a higher-ranked record replaces the stored one
    however late it arrives. Streamed rows have a null ``batch_id``.
    """
    target = lake.table("silver", TRANSACTIONS.name)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_by_rank(
            target, batch_df, [TRANSACTIONS.key], dedup_ranking(TRANSACTIONS)
        )

    lineage_columns = {
        "ingestion_timestamp": current_timestamp(),
        "batch_id": lit(None).cast("string"),
    }
    transactions_df = standardise(raw_df, TRANSACTIONS).withColumns(lineage_columns)
    return start_stream(lake, "maintain_silver", transactions_df, upsert_batch, every)


def daily_totals_table(lake: Lakehouse) -> Table:
    """Return the gold table of transaction counts and successful amounts per UTC day and channel."""
    return lake.table("gold", "daily_channel_totals")


def maintain_daily_totals(
    lake: Lakehouse,
    raw_df: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Aggregate ``raw_df`` by event date and channel, including late rows, and upsert the totals.

    Redelivered rows are counted once. The deduplication state stores only each row's digest.
    """
    keys = ["transaction_date", "channel"]
    transactions_df = standardise(raw_df, TRANSACTIONS).select(
        _row_digest().alias("digest"),
        utc.day("transaction_timestamp").alias("transaction_date"),
        "channel",
        "status",
        "amount",
    )
    totals_df = (
        deduplicate_stream(transactions_df, ["digest"])
        .groupBy(keys)
        .agg(
            count("*").alias("transaction_count"),
            expr("count_if(status = 'SUCCESS') AS successful_transactions"),
            coalesce_zero(F.sum(successful_amount())).alias("successful_amount"),
        )
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        with cached(updates_df):
            upsert(daily_totals_table(lake), updates_df, keys)

    return start_stream(
        lake,
        "maintain_daily_totals",
        totals_df,
        upsert_batch,
        every,
        output_mode="update",
        state_partitions=state_partitions,
    )


def _row_digest() -> Column:
    """Return the SHA-256 of a standardised transaction, using epoch microseconds to be time zone independent."""
    columns = (
        unix_micros(name) if name == "transaction_timestamp" else name
        for name in TRANSACTIONS.columns
    )
    return unhex(sha2(to_json(struct(*columns)), 256))
