"""Anti-money-laundering analytics jobs that run on a directory of raw extracts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import ACCOUNTS, ALERTS, CUSTOMERS, TRANSACTIONS
from ledgerloom.execution import new_scratch_path
from ledgerloom.gold.layer import TRANSACTION_ANALYTICS
from ledgerloom.risk import networks, propensity
from ledgerloom.silver.records import read_all_trusted, read_trusted

TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of customers linked directly or transitively by shared accounts, with their alerts."""
    silver = read_all_trusted(
        spark, data_dir, (CUSTOMERS, ACCOUNTS, TRANSACTIONS, ALERTS)
    )
    links = networks.account_sharing_links(
        silver[CUSTOMERS], silver[ACCOUNTS], silver[TRANSACTIONS]
    )
    return networks.build_customer_groups(silver[CUSTOMERS], links, silver[ALERTS])


def alert_risk_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score customers and merchants by their proximity to high-priority alerts in the payment graph."""
    silver = read_all_trusted(spark, data_dir, (TRANSACTIONS, ALERTS))
    return networks.propagate_risk(
        silver[TRANSACTIONS], silver[ALERTS], iterations, damping
    )


def alert_propensity_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on transactions before ``cutoff`` and predict the alert probability of those at or after it.

    The fitted model is saved to ``model_path``, which defaults to a path in the session's shared scratch directory.
    """
    transactions = TRANSACTION_ANALYTICS.from_silver(
        read_all_trusted(spark, data_dir, TRANSACTION_ANALYTICS.inputs)
    )
    alerts = read_trusted(spark, data_dir, ALERTS)
    return propensity.train_and_score(
        transactions,
        alerts,
        cutoff,
        model_path or new_scratch_path(spark, "alert-model"),
    )
