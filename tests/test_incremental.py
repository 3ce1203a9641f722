"""Tests that incremental jobs write each change exactly once, even when interrupted."""

import pytest
from pyspark.sql.functions import col
from ledgerloom.entities import TRANSACTIONS
from ledgerloom.gold.layer import (
    AML_RISK,
    CUSTOMER_360,
    TRANSACTION_ANALYTICS,
    store_mart,
)
from ledgerloom.gold.marts import customer_360
from ledgerloom.incremental import batches
from ledgerloom.sources.extracts import read_batches, read_extract
from tests.support import bag, get_physical_plan, stopping_before_publishing, utc


@pytest.fixture
def delivered(spark, odd_dir):
    return read_batches(spark, odd_dir)


@pytest.mark.parametrize("stop_at", ["bronze/loaded", "control/processed_batches"])
def test_interrupted_load_is_exactly_once_when_retried_with_new_data(
    lake, delivered, stop_at
):
    control = batches.control_table(lake)
    target = lake.table("bronze", "loaded")
    initial_df = delivered.filter(
        (col("batch_id") != "BATCH_004")
        & (col("ingestion_timestamp") < utc(2025, 1, 4))
    )
    with pytest.raises(InterruptedError), stopping_before_publishing(stop_at):
        batches.load_pending(initial_df, control, target)
    assert not control.exists()

    batches.load_pending(delivered, control, target)
    assert bag(target.read()) == bag(delivered)
    assert bag(control.read().select("batch_id")) == bag(
        delivered.select("batch_id").distinct()
    )


def test_run_without_pending_batches_is_noop(lake, delivered):
    control = batches.control_table(lake)
    plans = []
    for _ in range(2):
        batches.process_pending(
            delivered,
            control,
            lambda pending: plans.append(get_physical_plan(pending.rows)),
        )
    [plan] = plans
    assert "GreaterThanOrEqual(batch_id,BATCH/5 )" in plan


def test_register_batch_is_idempotent(spark, lake, odd_dir):
    table = lake.table("bronze", "batches")
    df = read_extract(spark, odd_dir, TRANSACTIONS)
    assert [
        batches.register_batch(table, df, batch_id) for batch_id in ("B1", "B1", "b1")
    ] == [True, False, True]
    assert table.read().count() == 2 * df.count()
