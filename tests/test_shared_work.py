"""Tests that large marts reuse pre-aggregations and avoid shuffling most transactions without changing results."""

import pytest

from ledgerloom.entities import (
    ACCOUNTS,
    ALERTS,
    BRANCHES,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
)
from ledgerloom.execution import materialise
from ledgerloom.gold import layer, marts
from ledgerloom.operators import joins
from ledgerloom.silver.records import standardise
from tests.support import bag, settings, shuffle_writes

ROW_COUNT = 24_000
SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "100",
    "spark.sql.files.maxPartitionBytes": "512k",
}


@pytest.fixture(scope="module")
def silver(spark):
    """Build synthetic silver tables. A few hot keys cover most transactions; some IDs are null or unmatched."""

    def make_table(entity, row_count, **column_exprs):
        column_exprs = {entity.key: "nullif(id, 11)", **column_exprs}
        columns = (
            f"string({column_exprs.get(column, 'id % 5')}) AS {column}"
            for column in entity.columns
        )
        return materialise(
            standardise(spark.range(0, row_count, 1, 8).selectExpr(*columns), entity),
            entity.name,
        )

    account_expr = "pmod(hash(id), IF(id % 7 = 0, 420, 200))"
    return {
        CUSTOMERS: make_table(CUSTOMERS, 200),
        ACCOUNTS: make_table(ACCOUNTS, 400, customer_id="id DIV 2"),
        MERCHANTS: make_table(MERCHANTS, 400),
        BRANCHES: make_table(BRANCHES, 4),
        ALERTS: make_table(ALERTS, 20),
        TRANSACTIONS: make_table(
            TRANSACTIONS,
            ROW_COUNT,
            transaction_timestamp="timestamp_seconds(1700000000 + nullif(id % 90, 1) * id)",
            account_id=f"nullif({account_expr}, 3)",
            customer_id=f"nullif(IF(id % 500 = 0, id % 13, {account_expr} DIV 2), 7)",
            merchant_id="IF(id % 4 = 0, NULL, pmod(hash(id, 1), IF(id % 9 = 0, 420, 100)))",
            amount="nullif(id % 977, 5) / 7 - 20",
            status="elt(int(id % 5) + 1, 'SUCCESS', 'FAILED', 'PENDING', 'REVERSED', NULL)",
        ),
    }


@pytest.mark.parametrize(
    "mart",
    [layer.CUSTOMER_360, layer.ACCOUNT_ANALYTICS, layer.BRANCH_PERFORMANCE],
    ids=lambda mart: mart.name,
)
def test_preaggregation_preserves_totals_and_reduces_shuffle(spark, silver, mart):
    with settings(spark, SMALL_LIMITS):
        baseline_df = mart.from_silver(silver)
        optimised_df = mart.drawing_on(
            marts.preaggregate_activity(silver[TRANSACTIONS])
        ).from_silver(silver)
        with shuffle_writes(spark) as baseline_shuffle:
            expected = bag(baseline_df)
        with shuffle_writes(spark) as optimised_shuffle:
            assert bag(optimised_df) == expected
    assert optimised_df.schema == baseline_df.schema
    assert optimised_shuffle["rows"] < baseline_shuffle["rows"] / 2


def test_preaggregation_is_skipped_for_high_cardinality_keys(spark, silver):
    transactions = silver[TRANSACTIONS]
    with settings(spark, SMALL_LIMITS):
        assert (
            marts.preaggregate_activity(
                transactions.withColumn("account_id", transactions.transaction_id)
            )
            is None
        )


def test_hot_key_transactions_avoid_shuffle_when_all_tables_exceed_broadcast_threshold(
    spark, silver
):
    expected = bag(layer.TRANSACTION_ANALYTICS.from_silver(silver))
    with settings(spark, SMALL_LIMITS):
        mart_df = layer.TRANSACTION_ANALYTICS.from_silver(silver)
        with shuffle_writes(spark) as shuffle_metrics:
            assert bag(mart_df) == expected
    assert shuffle_metrics["rows"] < ROW_COUNT / 4


def test_transaction_mart_finds_hot_keys_from_preaggregated_activity(spark, silver):
    mart = layer.TRANSACTION_ANALYTICS
    expected = bag(mart.from_silver(silver))
    with settings(spark, SMALL_LIMITS):
        with shuffle_writes(spark) as preaggregation_shuffle:
            activity_df = marts.preaggregate_activity(silver[TRANSACTIONS])
        with shuffle_writes(spark) as baseline_shuffle:
            mart.from_silver(silver)
        with shuffle_writes(spark) as optimised_shuffle:
            mart_df = mart.drawing_on(activity_df).from_silver(silver)
        assert bag(mart_df) == expected
    assert (
        baseline_shuffle["rows"] - optimised_shuffle["rows"]
        > 0.9 * preaggregation_shuffle["rows"]
    )


def test_cold_key_transactions_are_shuffled_but_not_sorted(spark, silver, capsys):
    expected = bag(layer.TRANSACTION_ANALYTICS.from_silver(silver))
    with settings(spark, SMALL_LIMITS):
        mart_df = layer.TRANSACTION_ANALYTICS.from_silver(silver)
        assert bag(mart_df) == expected
        mart_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" in plan
    assert "Sort" not in plan


def test_hash_join_uses_more_partitions_when_lookup_is_too_large_for_one_task(
    spark, silver, monkeypatch
):
    monkeypatch.setattr(joins, "HASHED_BYTES", 500)
    transactions = silver[TRANSACTIONS]
    accounts = silver[ACCOUNTS].select("account_id", "account_type")
    with settings(spark, {**SMALL_LIMITS, "spark.sql.shuffle.partitions": "1"}):
        joined_df = joins.join_lookup_groups(
            transactions,
            {"account_id": accounts},
            row_id="transaction_id",
            keys_from=transactions,
        )
        rows = joined_df.selectExpr(
            "int(account_id)", "account_type", "spark_partition_id()"
        ).collect()
    partitions_by_account = {}
    for account_id, _, partition_id in rows:
        partitions_by_account.setdefault(account_id, set()).add(partition_id)
    shuffle_partitions = {
        min(partitions)
        for partitions in partitions_by_account.values()
        if len(partitions) == 1
    }
    assert len(rows) == ROW_COUNT
    assert len(shuffle_partitions) > 3
