"""Gold jobs and audits that run on a directory of raw extracts. Jobs write their marts to a new lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import (
    ACCOUNTS,
    ALERTS,
    BRANCHES,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
    EntityTables,
)
from ledgerloom.execution import map_concurrently, materialise, releasing_scratch
from ledgerloom.gold import layer, marts
from ledgerloom.operators.joins import skew_aware_join
from ledgerloom.silver.records import (
    read_all_trusted,
    read_trusted,
    snapshot_trusted,
    standardise_and_deduplicate,
)
from ledgerloom.sources.extracts import read_extracts
from ledgerloom.sources.tables import Lakehouse


def _build_and_read_mart(
    spark: SparkSession,
    data_dir: str,
    mart: layer.Mart,
    overrides: EntityTables | None = None,
) -> DataFrame:
    lake, overrides = Lakehouse.fresh(spark), overrides or {}
    entities_to_read = tuple(
        entity for entity in mart.inputs if entity not in overrides
    )
    layer.store_mart(
        lake, mart, {**read_all_trusted(spark, data_dir, entities_to_read), **overrides}
    )
    return lake.table("gold", mart.name).read()


def _build_unvalidated_marts(spark: SparkSession, data_dir: str) -> layer.MartTables:
    """Write and return all five marts without grain validation, so that an audit can report a faulty build."""
    lake = Lakehouse.fresh(spark)
    silver = snapshot_trusted(spark, data_dir)
    with releasing_scratch(spark):
        activity = marts.preaggregate_activity(silver[TRANSACTIONS])
        bound_marts = [mart.drawing_on(activity) for mart in layer.MARTS]
        map_concurrently(
            spark,
            lambda mart: lake.table("gold", mart.name).replace(
                mart.from_silver(silver)
            ),
            bound_marts,
        )
    return layer.read_gold(lake)


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with account and transaction metrics."""
    return _build_and_read_mart(spark, data_dir, layer.CUSTOMER_360)


def gold_transaction_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with customer, account and merchant details and three data quality flags."""
    mart = layer.TRANSACTION_ANALYTICS
    return _build_and_read_mart(
        spark, data_dir, mart, snapshot_trusted(spark, data_dir, mart.inputs)
    )


def gold_aml_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the parties involved, and flag high-priority alerts and high-risk parties."""
    raw = read_extracts(spark, data_dir, (TRANSACTIONS, ALERTS))
    alerted_keys = {TRANSACTIONS.key: raw[ALERTS].select(TRANSACTIONS.key).distinct()}
    indexed_df = raw[TRANSACTIONS].select("*", "_metadata.row_index")
    alerted_df = materialise(
        skew_aware_join(indexed_df, alerted_keys, "left_semi", row_id="row_index").drop(
            "row_index"
        ),
        "flagged",
    )
    return _build_and_read_mart(
        spark,
        data_dir,
        layer.AML_RISK,
        {TRANSACTIONS: standardise_and_deduplicate(alerted_df, TRANSACTIONS)},
    )


def gold_account_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with transaction counts by status, successful amounts and last activity."""
    return _build_and_read_mart(spark, data_dir, layer.ACCOUNT_ANALYTICS)


def gold_branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per branch with account counts, transaction counts and successful amounts."""
    return _build_and_read_mart(spark, data_dir, layer.BRANCH_PERFORMANCE)


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five marts from the same silver snapshot and report their row and unique key counts."""
    return layer.build_gold_layer(
        Lakehouse.fresh(spark), snapshot_trusted(spark, data_dir)
    )
