"""Readers for the bank's raw Parquet extracts: ``<data_dir>/<table>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerloom.entities import ENTITIES, TRANSACTIONS, Entity, EntityTables

# Customer columns included in the change feed.
CUSTOMER_DETAILS = (
    "first_name",
    "last_name",
    "city",
    "state",
    "kyc_status",
    "risk_rating",
)

BATCH_SCHEMA = TRANSACTIONS.raw_schema.add("ingestion_timestamp", TimestampType()).add(
    "batch_id", StringType()
)
CONTROL_SCHEMA = (
    StructType().add("batch_id", StringType()).add("processed_at", TimestampType())
)
UPDATE_SCHEMA = StructType(
    [StructField(column, StringType()) for column in ("customer_id", *CUSTOMER_DETAILS)]
).add("update_timestamp", TimestampType())
LINE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_number", LongType())
    .add("line_text", StringType())
)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def read_extract(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw extract without cleaning or deduplicating it."""
    return _read(spark, data_dir, entity.extract, entity.raw_schema)


def read_extracts(
    spark: SparkSession, data_dir: str, entities: tuple[Entity, ...] = ENTITIES
) -> EntityTables:
    """Read the raw extracts for ``entities`` (all by default)."""
    return {entity: read_extract(spark, data_dir, entity) for entity in entities}


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions received after the initial full load, with their batch ID and ingestion time."""
    return _read(spark, data_dir, "transaction_batches", BATCH_SCHEMA)


def read_processed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch control table, which has one row for each time a batch was marked as processed."""
    return _read(spark, data_dir, "processed_batches", CONTROL_SCHEMA)


def read_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer change feed. Each row is a full after-image, not a partial update."""
    return _read(spark, data_dir, "customer_updates", UPDATE_SCHEMA)


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed contents of the transaction CSV files, one row per line."""
    return _read(spark, data_dir, "transaction_file_lines", LINE_SCHEMA)
