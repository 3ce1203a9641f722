"""Assertions that limit how much a job shuffles and how often it aggregates transactions."""

from hashlib import sha256
from unittest.mock import patch

from ledgerloom.entities import CUSTOMERS, TRANSACTIONS
from ledgerloom.gold import marts
from ledgerloom.sources.extracts import read_extract
from tests.odd_tables import write_tables
from tests.support import settings, shuffle_writes

SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "16k",
    "spark.sql.files.maxPartitionBytes": "1m",
}


def assert_cheaper_than_one_shuffle(spark, job, tmp_dir) -> None:
    """Assert that ``job`` shuffles under 75% of the bytes of a full shuffle of synthetic transactions too large to broadcast."""
    common_fields = {
        "customer_id": "C1",
        "account_id": "A1",
        "status": "SUCCESS",
        "amount": 1.0,
    }
    transactions = [
        {
            **common_fields,
            "transaction_id": f"T{i:06d}",
            "source_system": sha256(b"%d" % i).hexdigest(),
        }
        for i in range(10_000)
    ]
    extracts = {
        TRANSACTIONS.extract: transactions + transactions[::200],
        CUSTOMERS.extract: [{"customer_id": "C1"}],
    }
    data_dir = write_tables(tmp_dir, **extracts)
    with shuffle_writes(spark) as baseline_metrics:
        read_extract(spark, data_dir, TRANSACTIONS).repartition(4).write.format(
            "noop"
        ).mode("append").save()
    with settings(spark, SMALL_LIMITS), shuffle_writes(spark) as shuffle_metrics:
        assert job(spark, data_dir).collect()
    assert shuffle_metrics["bytes"] < baseline_metrics["bytes"] * 0.75


def assert_aggregated_once(spark, job, tmp_dir) -> None:
    """Assert that ``job`` aggregates synthetic transactions once. A low broadcast threshold simulates a large input."""
    transactions = [
        {
            "transaction_id": f"T{i}",
            "customer_id": "C1",
            "account_id": f"A{i % 3}",
            "status": "SUCCESS",
        }
        for i in range(30)
    ]
    data_dir = write_tables(
        tmp_dir,
        **{
            TRANSACTIONS.extract: transactions,
            CUSTOMERS.extract: [{"customer_id": "C1"}],
        },
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}),
        patch.object(
            marts, "transaction_metrics", wraps=marts.transaction_metrics
        ) as aggregation_spy,
    ):
        assert job(spark, data_dir).collect()
    assert aggregation_spy.call_count == 1
