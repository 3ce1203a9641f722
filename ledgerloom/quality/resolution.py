"""Track which quarantined transactions were corrected by a later load and which remain unresolved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, struct, when

from ledgerloom.operators.joins import skew_aware_join, prune_lookup
from ledgerloom.quality.gate import split_valid
from ledgerloom.sources.tables import Lakehouse

KEY = "transaction_id"
CASE_KEYS = ["batch_id", KEY, "rejection_reason"]


def classify_resolutions(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return one row per batch, transaction and rejection reason in ``rejected_df``, with its ``resolution``.

    In order of precedence: NO_ID; CORRECTED, if a valid version was loaded after all of the case's rows;
    VALID_VERSION_EXISTS; and MISSING. Corrected cases reference the earliest correcting load. A null
    ``ingestion_timestamp`` is treated as earlier than any other. Both sides are reduced to one row per transaction and
    load before the join, regardless of how often an id is duplicated.
    """
    cases = rejected_df.groupBy(CASE_KEYS).agg(
        count("*").alias("record_count"), F.max("ingestion_timestamp").alias("last")
    )
    load = struct(col("ingestion_timestamp").alias("at"), "batch_id").alias("load")
    valid_loads = prune_lookup(valid_df, rejected_df, KEY).select(KEY, load).distinct()
    is_later_load = expr("load.at > last OR load.at IS NOT NULL AND last IS NULL")
    resolution = (
        when(isnull(KEY), "NO_ID")
        .when(isnotnull("correction"), "CORRECTED")
        .when(col("valid_loads") > 0, "VALID_VERSION_EXISTS")
        .otherwise("MISSING")
    )
    return (
        skew_aware_join(cases, {KEY: valid_loads}, row_id=struct(CASE_KEYS))
        .groupBy(*CASE_KEYS, "record_count")
        .agg(
            F.min(when(is_later_load, col("load"))).alias("correction"),
            count("load").alias("valid_loads"),
        )
        .select(
            *CASE_KEYS,
            "record_count",
            resolution.alias("resolution"),
            col("correction.batch_id").alias("corrected_by_batch"),
            col("correction.at").alias("corrected_at"),
        )
    )


def quarantine_and_resolve(lake: Lakehouse, transactions: DataFrame) -> DataFrame:
    """Quarantine invalid standardised ``transactions``, then write and return the `classify_resolutions` result."""
    valid_df, rejected_df = split_valid(transactions)
    quarantined_df = lake.table("quarantine", "deliveries").replace(rejected_df)
    return lake.table("quarantine", "resolutions").replace(
        classify_resolutions(valid_df, quarantined_df)
    )
