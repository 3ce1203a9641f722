"""Profile the six CSV sources of a full load and ingest them unchanged."""

import posixpath
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, when

from ledgerloom.entities import CUSTOMERS, ENTITIES, Entity, EntityTables
from ledgerloom.execution import map_concurrently
from ledgerloom.operators.frames import from_values
from ledgerloom.quality.profiles import load_profile
from ledgerloom.sources import files
from ledgerloom.sources.csv_sources import (
    MALFORMED,
    read_header,
    read_source,
    source_path,
)
from ledgerloom.sources.tables import Lakehouse, Table

# Batch id of the initial full load.
FIRST_BATCH = "BATCH_001"
PROFILE_TABLE = "data_quality_profile"
SOURCE_PROFILE_SCHEMA = "source string, columns array<string>, row_count bigint"


class _MalformedRecordsError(Exception):
    """Raised to abort the commit of a write that contains malformed records."""


@dataclass(frozen=True)
class CustomerSourceProfile:
    """Initial profile of the customer source: its columns, row count and rows with a null KYC status."""

    columns: list[str]
    row_count: int
    without_kyc: DataFrame


def require_sources(spark: SparkSession, source_dir: str) -> None:
    """Check that all six sources exist, raising `FileNotFoundError` with any missing paths."""
    paths = (source_path(source_dir, entity) for entity in ENTITIES)
    missing_paths = [path for path in paths if not files.exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Not delivered: {', '.join(missing_paths)}")


def profile_customer_source(
    lake: Lakehouse, source_dir: str, single_line: bool = False
) -> CustomerSourceProfile:
    """Create the lakehouse directories, profile the customer source and append the result to the audit layer."""
    lake.create_layers()
    path = source_path(source_dir, CUSTOMERS)
    columns = read_header(lake.spark, path)
    if columns != CUSTOMERS.columns:
        raise ValueError(f"{path} has the columns {columns}, not {CUSTOMERS.columns}")
    source_df = read_source(lake.spark, path, CUSTOMERS, single_line).drop(MALFORMED)
    profile = CustomerSourceProfile(
        columns, source_df.count(), source_df.filter("kyc_status IS NULL")
    )
    audit_df = from_values(
        lake.spark, [(path, columns, profile.row_count)], SOURCE_PROFILE_SCHEMA
    )
    lake.table("audit", "source_probes").append(
        audit_df.withColumn("probed_at", current_timestamp())
    )
    return profile


def malformed_records_table(lake: Lakehouse, entity: Entity) -> Table:
    """Return the quarantine table for an entity's latest load. It exists only once a load has rejected records."""
    return lake.table("quarantine", f"malformed_{entity.name}")


def count_malformed(lake: Lakehouse) -> int:
    """Return the total row count of `malformed_records_table` across all entities."""
    tables = (malformed_records_table(lake, entity) for entity in ENTITIES)
    return sum(table.read().count() for table in tables if table.exists())


def _load_records(
    lake: Lakehouse, df: DataFrame, entity: Entity, lineage: Mapping[str, Column]
) -> DataFrame:
    """Write records to bronze and quarantine the malformed ones.

    The source is parsed once. A clean source is also written once; otherwise a second write drops the malformed rows.
    """
    bronze_table = lake.table("bronze", entity.name)
    quarantine_table = malformed_records_table(lake, entity)
    is_malformed = isnotnull(MALFORMED)
    error_columns = (MALFORMED, "file_path")
    annotated_df = df.withColumn(
        "file_path", when(is_malformed, col("_metadata.file_path"))
    ).withColumns(lineage)
    try:
        with bronze_table.replacing(annotated_df, None, *error_columns) as staged_df:
            malformed_count = staged_df.filter(is_malformed).count()
            if malformed_count or quarantine_table.exists():
                quarantine_table.replace(
                    staged_df.filter(is_malformed).hint("rebalance")
                )
            if malformed_count:
                raise _MalformedRecordsError
            return staged_df.drop(*error_columns)
    except _MalformedRecordsError:
        return bronze_table.replace(
            staged_df.filter(~is_malformed).drop(*error_columns)
        )


def load_source(
    lake: Lakehouse, path: str, entity: Entity, single_line: bool = False
) -> DataFrame:
    """Overwrite an entity's bronze table with the source at ``path``, using one ingestion timestamp for all rows.

    Malformed records are never partially loaded: they are quarantined in `malformed_records_table`.
    See `read_source` for ``single_line``.
    """
    source_df = read_source(lake.spark, path, entity, single_line)
    return _load_records(
        lake, source_df, entity, {"ingestion_timestamp": current_timestamp()}
    )


def load_with_lineage(
    lake: Lakehouse, path: str, entity: Entity, batch_id: str = FIRST_BATCH
) -> DataFrame:
    """Load a source like `load_source`, also adding the source file name and batch id to every row."""
    lineage = {
        "source_file": lit(posixpath.basename(path)),
        "ingestion_timestamp": current_timestamp(),
        "batch_id": lit(batch_id),
    }
    return _load_records(lake, read_source(lake.spark, path, entity), entity, lineage)


def read_bronze(lake: Lakehouse) -> EntityTables:
    """Read the six bronze tables."""
    return {entity: lake.table("bronze", entity.name).read() for entity in ENTITIES}


def build_bronze_layer(
    lake: Lakehouse, source_dir: str, single_line: Collection[str] = ()
) -> DataFrame:
    """Overwrite the six bronze tables, then write and return their data quality profile.

    ``single_line`` lists the entities whose values never contain line breaks, which makes their files splittable.
    """

    def load_entity(entity: Entity) -> None:
        load_source(
            lake, source_path(source_dir, entity), entity, entity.name in single_line
        )

    map_concurrently(lake.spark, load_entity, ENTITIES)
    return lake.table("bronze", PROFILE_TABLE).replace(load_profile(read_bronze(lake)))
