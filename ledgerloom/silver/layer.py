"""Write the silver tables, with data quality checks before and after deduplication."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import current_timestamp, expr, lit

from ledgerloom.bronze.layer import FIRST_BATCH
from ledgerloom.entities import ENTITIES, TRANSACTIONS, Entity, EntityTables
from ledgerloom.execution import map_concurrently, releasing_scratch, run_concurrently
from ledgerloom.operators.frames import from_values, union_labelled
from ledgerloom.operators.keys import key_counts, replace_if_unique
from ledgerloom.quality.integrity import integrity_summary
from ledgerloom.quality.metrics import record_metrics
from ledgerloom.quality.profiles import null_business_count_expr
from ledgerloom.silver.records import standardise_and_deduplicate
from ledgerloom.sources.key_ranges import KeyRanges
from ledgerloom.sources.tables import Lakehouse

_METRICS_SCHEMA = """
    table_name string, total_records bigint, received_keys bigint, null_key_records bigint,
    null_business_records bigint, silver_rows bigint, silver_keys bigint
"""


def store_silver(lake: Lakehouse, raw_df: DataFrame, entity: Entity) -> Row:
    """Replace an entity's silver table and return its audited key counts.

    Rows from bronze keep their ingestion timestamp; rows read directly from an extract get the current time.
    To support later merges, transactions are tagged with the first batch ID and range-partitioned by transaction ID.
    """
    with releasing_scratch(lake.spark):
        silver_df, ranges = standardise_and_deduplicate(raw_df, entity), None
        if "ingestion_timestamp" not in silver_df.columns:
            silver_df = silver_df.withColumn("ingestion_timestamp", current_timestamp())
        if entity is TRANSACTIONS:
            silver_df = silver_df.withColumn("batch_id", lit(FIRST_BATCH))
            ranges = KeyRanges.measure(raw_df, entity.key).for_rewriting(raw_df)
        return replace_if_unique(
            lake.table("silver", entity.name), silver_df, entity.key, ranges
        )


def store_all_silver(lake: Lakehouse, raw_tables: EntityTables) -> dict[str, Row]:
    """Run `store_silver` concurrently for several entities and return the key counts by table name."""
    counts = map_concurrently(
        lake.spark,
        lambda entity: store_silver(lake, raw_tables[entity], entity),
        raw_tables,
    )
    return {entity.name: count for entity, count in zip(raw_tables, counts)}


def read_silver(
    lake: Lakehouse, entities: tuple[Entity, ...] = ENTITIES
) -> EntityTables:
    """Read the silver tables for ``entities`` (all six by default)."""
    return {entity: lake.table("silver", entity.name).read() for entity in entities}


def build_silver_layer(lake: Lakehouse, raw: EntityTables) -> DataFrame:
    """Replace the six silver tables and return the number of duplicates removed from each.

    This report is written to the audit layer, along with key profiles from before deduplication and counts of
    referential integrity violations. Orphaned records are reported but not removed. Finally, each table's
    metrics are appended to the metrics history.
    """
    profiles = {
        entity.name: key_counts(
            raw[entity], entity.key, null_business_count_expr(entity)
        )
        for entity in raw
    }
    raw_stats, counts = run_concurrently(
        lake.spark,
        union_labelled("table_name", profiles).collect,
        lambda: store_all_silver(lake, raw),
    )
    metric_rows = [
        (*row, counts[row.table_name].total_rows, counts[row.table_name].unique_keys)
        for row in raw_stats
    ]
    metrics_df = from_values(lake.spark, metric_rows, _METRICS_SCHEMA)
    metrics_df = metrics_df.withColumn(
        "duplicate_records", expr("total_records - received_keys")
    )
    key_profile_df = metrics_df.selectExpr(
        "table_name",
        "total_records AS total_rows",
        "received_keys AS unique_keys",
        "null_key_records AS null_keys",
        "duplicate_records",
    )
    dedup_report_df = metrics_df.selectExpr(
        "table_name",
        "total_records AS source_records",
        "silver_rows AS total_rows",
        "silver_keys AS unique_keys",
        "total_records - silver_rows AS records_removed",
    )
    *_, stored_report_df = run_concurrently(
        lake.spark,
        lambda: lake.table("audit", "integrity_summary").replace(
            integrity_summary(read_silver(lake))
        ),
        lambda: lake.table("audit", "key_readiness").replace(key_profile_df),
        lambda: lake.table("audit", "silver_records").replace(dedup_report_df),
    )
    record_metrics(lake, metrics_df)
    return stored_report_df
