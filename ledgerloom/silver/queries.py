"""Silver jobs that run on a directory of raw extracts. Each writes its tables to a new lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import (
    ACCOUNTS,
    ALERTS,
    BRANCHES,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
)
from ledgerloom.silver.layer import build_silver_layer, store_silver
from ledgerloom.sources.extracts import read_extract, read_extracts
from ledgerloom.sources.tables import Lakehouse


def _build_silver_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    store_silver(lake, read_extract(spark, data_dir, entity), entity)
    return lake.table("silver", entity.name).read()


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardised record per customer, preferring records with location and risk details."""
    return _build_silver_table(spark, data_dir, CUSTOMERS)


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete standardised record for each account."""
    return _build_silver_table(spark, data_dir, ACCOUNTS)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete standardised record for each transaction."""
    return _build_silver_table(spark, data_dir, TRANSACTIONS).drop("batch_id")


def silver_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete standardised record for each merchant."""
    return _build_silver_table(spark, data_dir, MERCHANTS)


def silver_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete standardised record for each branch."""
    return _build_silver_table(spark, data_dir, BRANCHES)


def silver_aml_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete standardised record for each anti-money-laundering alert."""
    return _build_silver_table(spark, data_dir, ALERTS)


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six silver tables and report the number of duplicates removed from each."""
    return build_silver_layer(Lakehouse.fresh(spark), read_extracts(spark, data_dir))
