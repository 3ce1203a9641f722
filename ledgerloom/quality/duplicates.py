"""Find duplicate keys and classify them as exact or conflicting duplicates.

Duplicates conflict if and only if their minimum and maximum values differ. Comparing these instead of
counting distinct values needs a single shuffle and allows map-side aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct, expr, xxhash64

from ledgerloom.entities import TRANSACTIONS, Entity, EntityTables
from ledgerloom.functions import utc
from ledgerloom.functions.measures import flag
from ledgerloom.operators.frames import union_labelled
from ledgerloom.operators.keys import key_counts, find_duplicate_keys
from ledgerloom.silver.records import standardise


def profile_keys(raw_tables: EntityTables) -> DataFrame:
    """Count rows, distinct keys, null keys and duplicate rows (beyond the first per key) for each table."""
    counts = {
        entity.name: key_counts(df, entity.key) for entity, df in raw_tables.items()
    }
    return union_labelled("table_name", counts).withColumn(
        "duplicate_records", expr("total_rows - unique_keys")
    )


def duplicate_keys(raw_tables: EntityTables) -> DataFrame:
    """Return every key, including null, that has more than one row in its table."""
    keys = {
        entity.name: df.selectExpr(f"{entity.key} AS key_value")
        for entity, df in raw_tables.items()
    }
    return find_duplicate_keys(
        union_labelled("table_name", keys), ["table_name", "key_value"]
    )


def count_loads_per_duplicate(loads: DataFrame, key: str) -> DataFrame:
    """Count the loads that contain each duplicate key. A count of 1 means it was duplicated within one load."""
    return (
        loads.groupBy(key)
        .agg(
            count("*").alias("record_count"),
            count_distinct("ingestion_timestamp").alias("distinct_ingestion_times"),
        )
        .filter("record_count > 1")
    )


def _flag_column_conflicts(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Flag the attributes with conflicting values for each duplicate key. The flag is null if all values are null."""
    conflict_flags = (
        expr(f"min({column}) <> max({column}) AS {column}")
        for column in entity.attributes
    )
    key_stats = (
        standardise(raw_df, entity)
        .groupBy(entity.key)
        .agg(count("*").alias("copies"), *conflict_flags)
    )
    return key_stats.filter("copies > 1")


def classify_duplicates_by_column(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Count exact and conflicting duplicate keys. Null versus non-null is not a conflict.

    A key with no conflicts is excluded from both counts if some column is null in all of its rows.
    """
    has_conflict = expr(" OR ".join(entity.attributes))
    return _flag_column_conflicts(raw_df, entity).agg(
        count("*").alias(f"duplicate_{entity.key}s"),
        F.sum(flag(~has_conflict)).alias("exact_duplicate_ids"),
        F.sum(flag(has_conflict)).alias("conflicting_duplicate_ids"),
    )


def count_conflicts_per_column(raw_tables: EntityTables) -> DataFrame:
    """Count the duplicate keys with conflicting values in each column. Rows with a null key are ignored."""
    reports = {}
    for entity, df in raw_tables.items():
        counts = _flag_column_conflicts(
            df.dropna(subset=entity.key), entity
        ).selectExpr(
            "count(*) AS duplicate_keys",
            *(f"count_if({column}) AS {column}" for column in entity.attributes),
        )
        reports[entity.name] = counts.unpivot(
            "duplicate_keys", entity.attributes, "column_name", "conflicting_keys"
        )
    report = union_labelled("table_name", reports)
    return report.select(
        "table_name", "column_name", "duplicate_keys", "conflicting_keys"
    )


def classify_duplicates_by_row(raw_tables: EntityTables) -> DataFrame:
    """Count exact and conflicting duplicate keys for each table. Null versus non-null is a conflict.

    Rows are compared by a 64-bit hash, so that only keys and hashes are shuffled.
    """
    reports = {}
    for entity, df in raw_tables.items():
        standardised_df = standardise(df, entity)
        key_stats = (
            standardised_df.select(
                entity.key, _fingerprint(standardised_df, entity).alias("version")
            )
            .groupBy(entity.key)
            .agg(
                count("*").alias("copies"), expr("min(version) = max(version) AS agree")
            )
        )
        reports[entity.name] = key_stats.filter("copies > 1").selectExpr(
            "count(*) AS duplicate_keys",
            "sum(int(agree)) AS exact_duplicates",
            "sum(int(NOT agree)) AS conflicting_duplicates",
        )
    return union_labelled("table_name", reports)


def _fingerprint(standardised_df: DataFrame, entity: Entity) -> Column:
    """Hash the row's attributes joined by '|'. For transactions, the foreign keys precede the timestamp."""
    foreign_keys = (
        [parent.key for parent in entity.parents] if entity is TRANSACTIONS else []
    )
    columns = foreign_keys + [
        column for column in entity.attributes if column not in foreign_keys
    ]
    dtypes = dict(standardised_df.dtypes)
    values = (
        utc.to_timestamp_ntz(column) if dtypes[column] == "timestamp" else column
        for column in columns
    )
    return xxhash64(concat_ws("|", *values))
