"""Data quality reports and quality gate checks, run on a directory of raw extracts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.bronze.layer import FIRST_BATCH
from ledgerloom.entities import (
    ACCOUNTS,
    ALERTS,
    BRANCHES,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
)
from ledgerloom.execution import materialise
from ledgerloom.gold.layer import TRANSACTION_ANALYTICS
from ledgerloom.operators.frames import union_labelled
from ledgerloom.quality import duplicates, gate, profiles, resolution
from ledgerloom.silver.records import (
    read_all_trusted,
    read_trusted,
    snapshot_trusted,
    standardise,
)
from ledgerloom.sources.extracts import read_batches, read_extract, read_extracts
from ledgerloom.sources.tables import Lakehouse

REPORTING_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every source column before and after standardisation."""
    return profiles.null_profile(read_extracts(spark, data_dir))


def category_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical columns in the bronze and silver layers."""
    distributions_by_layer = {
        "bronze": profiles.value_distributions(
            read_extracts(spark, data_dir), profiles.RAW_CATEGORIES
        ),
        "silver": profiles.value_distributions(
            read_all_trusted(spark, data_dir), profiles.CLEAN_CATEGORIES
        ),
    }
    return union_labelled("layer", distributions_by_layer)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each categorical column before and after cleaning."""
    return profiles.category_cardinality(read_extracts(spark, data_dir))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of the raw transaction amounts and count those that are negative or zero."""
    return profiles.amount_range(read_extract(spark, data_dir, TRANSACTIONS))


def date_domain_checks(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Count birth dates, account openings and alerts after ``now``, and negative credit limits."""
    return profiles.count_domain_violations(
        read_all_trusted(spark, data_dir, (CUSTOMERS, ACCOUNTS, ALERTS)), now
    )


def key_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness and completeness of each source table's business key."""
    return duplicates.profile_keys(read_extracts(spark, data_dir))


def duplicate_key_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every business key that occurs more than once in a source table."""
    return duplicates.duplicate_keys(read_extracts(spark, data_dir))


def customer_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact and conflicting duplicate customers, comparing column by column."""
    return duplicates.classify_duplicates_by_column(
        read_extract(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


def duplicate_classes_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact and conflicting duplicates in the five non-customer tables, comparing whole standardised rows."""
    entities = (ACCOUNTS, TRANSACTIONS, MERCHANTS, BRANCHES, ALERTS)
    return duplicates.classify_duplicates_by_row(
        read_extracts(spark, data_dir, entities)
    )


def duplicate_conflict_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting duplicates per column, to show where deduplication has to choose between values."""
    return duplicates.count_conflicts_per_column(read_extracts(spark, data_dir))


def duplicate_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicate transaction id in the batches occurs within one load or across loads."""
    return duplicates.count_loads_per_duplicate(
        read_batches(spark, data_dir), TRANSACTIONS.key
    )


def source_system_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per source system, to show which one to fix first."""
    return gate.source_scorecard(
        standardise(read_extract(spark, data_dir, TRANSACTIONS), TRANSACTIONS)
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined transactions were corrected by a later load and which still have no valid version."""
    initial_load = read_trusted(spark, data_dir, TRANSACTIONS).withColumn(
        "batch_id", lit(FIRST_BATCH)
    )
    incremental_loads = standardise(read_batches(spark, data_dir), TRANSACTIONS)
    transactions = incremental_loads.unionByName(
        materialise(initial_load, TRANSACTIONS.name), allowMissingColumns=True
    )
    return resolution.quarantine_and_resolve(Lakehouse.fresh(spark), transactions)


def batch_volume_monitor(
    spark: SparkSession, data_dir: str, tolerance_pct: float = 50
) -> DataFrame:
    """Report counts and gate status per batch, flagging row count changes above ``tolerance_pct``."""
    return gate.evaluate_batches(
        standardise(read_batches(spark, data_dir), TRANSACTIONS), tolerance_pct
    )
