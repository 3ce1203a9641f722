"""Streaming output matches batch output across incremental deliveries, restarts and failures."""

import os
import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.bronze.deliveries import loaded_table, malformed_table
from ledgerloom.entities import ALERTS, CUSTOMERS, MERCHANTS, TRANSACTIONS
from ledgerloom.functions import utc
from ledgerloom.gold.layer import AML_RISK
from ledgerloom.operators.dedup import deduplicate_stream
from ledgerloom.quality.gate import split_valid
from ledgerloom.silver.layer import store_all_silver
from ledgerloom.silver.records import read_all_trusted, read_trusted, standardise
from ledgerloom.sources.delivery_lines import parse_lines
from ledgerloom.sources.extracts import (
    read_batches,
    read_extract,
    read_extracts,
    read_file_lines,
)
from ledgerloom.streaming import alerts, transactions
from ledgerloom.streaming.runner import (
    STATE_SETTINGS,
    STATE_STORE,
    read_parquet_stream,
    start_stream,
)
from tests.odd_tables import SCHEMAS, generate_edge_case_tables
from tests.support import bag, shuffle_writes, stopping_before_publishing, unreadable

DELIVERY_COUNT = 3
HDFS_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


class ParquetFeed:
    """Streaming source that delivers rows as Parquet files. Defaults to a shuffled edge-case table."""

    def __init__(self, spark, base_dir, table_name, rows=None):
        self._folder = base_dir / table_name
        self._folder.mkdir()
        self._schema = to_arrow_schema(SCHEMAS[table_name])
        self._rows = rows or random.Random(1).sample(
            generate_edge_case_tables()[table_name],
            len(generate_edge_case_tables()[table_name]),
        )
        self.stream = read_parquet_stream(spark, str(self._folder), SCHEMAS[table_name])

    def deliver(self, delivery_index):
        pq.write_table(
            pa.Table.from_pylist(
                self._rows[delivery_index::DELIVERY_COUNT], self._schema
            ),
            self._folder / f"{delivery_index}.parquet",
        )


def replay_deliveries(start_query, *delivery_callbacks, crash_at):
    """Run the query after each delivery. On the second, inject a failure while writing table ``crash_at``, then restart."""
    for delivery_index in range(DELIVERY_COUNT):
        for deliver in delivery_callbacks:
            deliver(delivery_index)
        if delivery_index == 1:
            with pytest.raises(
                StreamingQueryException, match="Stopped"
            ), stopping_before_publishing(crash_at):
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_ingests_each_line_exactly_once(spark, lake, odd_dir, tmp_path):
    lines = generate_edge_case_tables()["transaction_file_lines"]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def deliver(delivery_index):
        file_name = sorted({line["file_name"] for line in lines})[delivery_index]
        text = "".join(
            line["line_text"] + "\n" for line in lines if line["file_name"] == file_name
        )
        (landing_dir / file_name).write_text(text, encoding="utf-8")
        backdated_timestamp = (
            datetime.now() - timedelta(90 * delivery_index)
        ).timestamp()
        os.utime(landing_dir / file_name, (backdated_timestamp, backdated_timestamp))

    replay_deliveries(
        lambda: transactions.ingest_files(lake, str(landing_dir)),
        deliver,
        crash_at="quarantine/malformed_lines",
    )

    loaded_df, rejected_df = parse_lines(read_file_lines(spark, odd_dir))
    assert bag(loaded_table(lake).read().drop("ingestion_timestamp")) == bag(loaded_df)
    assert bag(malformed_table(lake).read()) == bag(rejected_df)
    totals_df = transactions.ingest_summary(lake).groupBy().sum()
    assert bag(totals_df) == bag(
        [
            (
                loaded_df.count(),
                rejected_df.count(),
                loaded_df.where("amount IS NULL").count(),
            )
        ]
    )


def test_each_row_passes_or_is_quarantined_exactly_once(spark, lake, odd_dir, tmp_path):
    feed = ParquetFeed(spark, tmp_path, "transaction_batches")
    replay_deliveries(
        lambda: transactions.gate_transactions(lake, feed.stream),
        feed.deliver,
        crash_at="quarantine/arrivals",
    )

    valid_df, rejected_df = split_valid(
        standardise(read_batches(spark, odd_dir), TRANSACTIONS)
    )
    assert bag(lake.table("silver", "passed_arrivals").read()) == bag(valid_df)
    outcomes_df = transactions.gate_summary(lake).groupBy("outcome").sum("record_count")
    assert bag(outcomes_df) == bag(
        rejected_df.groupBy("rejection_reason").count()
    ) + bag([("PASSED", valid_df.count())])


def test_streaming_silver_matches_batch_output(spark, lake, odd_dir, tmp_path):
    feed = ParquetFeed(spark, tmp_path, TRANSACTIONS.extract)
    replay_deliveries(
        lambda: transactions.maintain_silver(lake, feed.stream),
        feed.deliver,
        crash_at="silver/transactions",
    )
    silver_df = lake.table("silver", "transactions").read().select(TRANSACTIONS.columns)
    assert bag(silver_df) == bag(read_trusted(spark, odd_dir, TRANSACTIONS))


def test_daily_totals_aggregate_distinct_rows_by_event_date(
    spark, lake, odd_dir, tmp_path
):
    feed = ParquetFeed(spark, tmp_path, TRANSACTIONS.extract)
    replay_deliveries(
        lambda: transactions.maintain_daily_totals(lake, feed.stream),
        feed.deliver,
        crash_at="daily_channel_totals",
    )

    distinct_df = standardise(
        read_extract(spark, odd_dir, TRANSACTIONS), TRANSACTIONS
    ).distinct()
    expected_df = distinct_df.groupBy(utc.day("transaction_timestamp"), "channel").agg(
        count("*"),
        expr("count_if(status = 'SUCCESS')"),
        expr("sum(IF(status = 'SUCCESS', nvl(amount, 0), 0))"),
    )
    assert bag(transactions.daily_totals_table(lake).read()) == bag(expected_df)
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


def test_alert_queue_matches_urgent_alert_mart_rows(spark, lake, odd_dir, tmp_path):
    feed = ParquetFeed(spark, tmp_path, ALERTS.extract)
    silver_dfs = read_all_trusted(spark, odd_dir)
    store_all_silver(
        lake, read_extracts(spark, odd_dir, (TRANSACTIONS, CUSTOMERS, MERCHANTS))
    )
    replay_deliveries(
        lambda: alerts.maintain_queue(lake, feed.stream),
        feed.deliver,
        crash_at="gold/alert_queue",
    )
    urgent_df = AML_RISK.from_silver(silver_dfs).where(
        "is_high_priority + involves_high_risk_party > 0"
    )
    assert bag(alerts.queue_table(lake).read()) == bag(
        urgent_df.select(alerts.QUEUE_COLUMNS)
    )


def test_running_stream_removes_downgraded_alert_and_does_not_requeue_it(
    spark, lake, odd_dir, tmp_path
):
    partial_alert = {"alert_id": "L1", "severity": "HIGH"}
    complete_alert = {"alert_id": "L1", "severity": "LOW", "case_status": "CLEARED"}
    feed = ParquetFeed(
        spark, tmp_path, ALERTS.extract, [partial_alert, complete_alert, partial_alert]
    )
    store_all_silver(
        lake, read_extracts(spark, odd_dir, (TRANSACTIONS, CUSTOMERS, MERCHANTS))
    )
    query = alerts.maintain_queue(lake, feed.stream, every="100 milliseconds")
    queue_sizes = []
    try:
        for delivery_index in range(DELIVERY_COUNT):
            feed.deliver(delivery_index)
            query.processAllAvailable()
            queue_sizes.append(alerts.queue_table(lake).read().count())
    finally:
        query.stop()
    assert queue_sizes == [1, 0, 0]


def test_enriching_recent_alerts_prunes_older_transaction_ranges(
    spark, lake, sample_dir, tmp_path
):
    store_all_silver(
        lake, read_extracts(spark, sample_dir, (TRANSACTIONS, CUSTOMERS, MERCHANTS))
    )
    silver_table = lake.table("silver", TRANSACTIONS.name)
    last_range = len(silver_table.ranges().bounds)
    recent_transaction = silver_table.read([last_range]).where("amount > 0").first()
    alert_rows = [
        {
            "alert_id": "L1",
            "severity": "HIGH",
            "transaction_id": recent_transaction.transaction_id,
        }
    ]
    feed = ParquetFeed(spark, tmp_path, ALERTS.extract, alert_rows)
    feed.deliver(0)
    with unreadable(silver_table.read(range(last_range))):
        alerts.maintain_queue(lake, feed.stream).awaitTermination()
    assert [
        alert.transaction_amount for alert in alerts.queue_table(lake).read().collect()
    ] == [recent_transaction.amount]


def test_skewed_join_key_is_distributed_across_tasks(spark, lake, tmp_path):
    timestamps = [
        f"{datetime(2024, 5, 1) + timedelta(seconds=second)}" for second in range(8000)
    ]
    transaction_rows = [
        {"transaction_id": "T1", "transaction_timestamp": timestamp}
        for timestamp in timestamps
    ]
    alert = {
        "alert_id": "L1",
        "transaction_id": "T1",
        "alert_timestamp": "2024-05-02 00:00:00",
    }
    alert_feed = ParquetFeed(spark, tmp_path, ALERTS.extract, [alert])
    transaction_feed = ParquetFeed(
        spark, tmp_path, TRANSACTIONS.extract, transaction_rows
    )
    for feed, delivery_index in product(
        [alert_feed, transaction_feed], range(DELIVERY_COUNT)
    ):
        feed.deliver(delivery_index)
    alerts.match_transactions(
        lake, alert_feed.stream, transaction_feed.stream, state_partitions=8
    ).awaitTermination()
    rows_per_task = bag(
        alerts.matches_table(lake).read().select("_metadata.file_name")
    ).values()
    assert sum(rows_per_task) == 8000 and max(rows_per_task) < 2 * 8000 / 8


def test_alerts_are_not_replicated_for_unique_join_keys(
    spark, lake, tmp_path, as_if_large
):
    key_rows = [{"transaction_id": f"T{i}"} for i in range(500)]
    alert_feed = ParquetFeed(
        spark,
        tmp_path,
        ALERTS.extract,
        [{**row, "alert_timestamp": "2024-05-02"} for row in key_rows],
    )
    transaction_rows = [
        {**row, "transaction_timestamp": "2024-05-01 00:00:00"} for row in key_rows
    ]
    transaction_feed = ParquetFeed(
        spark, tmp_path, TRANSACTIONS.extract, transaction_rows
    )
    with shuffle_writes(spark) as shuffle_metrics:
        for delivery_index in range(DELIVERY_COUNT):
            alert_feed.deliver(delivery_index)
            transaction_feed.deliver(DELIVERY_COUNT - 1 - delivery_index)
            alerts.match_transactions(
                lake, alert_feed.stream, transaction_feed.stream, state_partitions=2
            ).awaitTermination()
    matches_df = (
        alerts.matches_table(lake).read().select("transaction_id", "lag_seconds")
    )
    assert bag(matches_df) == bag((row["transaction_id"], 86_400) for row in key_rows)
    assert shuffle_metrics["rows"] < 20 * len(key_rows)


@pytest.mark.parametrize("chosen_store", [None, HDFS_STATE_STORE])
def test_alerts_join_transactions_regardless_of_arrival_order(
    spark, lake, odd_dir, tmp_path, chosen_store
):
    if chosen_store:
        spark = spark.newSession()
        spark.conf.set(STATE_STORE, chosen_store)
    alert_feed, transaction_feed = (
        ParquetFeed(spark, tmp_path, entity.extract)
        for entity in (ALERTS, TRANSACTIONS)
    )
    replay_deliveries(
        lambda: alerts.match_transactions(
            lake, alert_feed.stream, transaction_feed.stream, state_partitions=3
        ),
        alert_feed.deliver,
        transaction_feed.deliver,
        crash_at="gold/alert_matches",
    )

    def collect_rows(entity, *columns):
        return bag(
            standardise(read_extract(spark, odd_dir, entity), entity).select(*columns)
        )

    candidate_pairs = product(
        collect_rows(ALERTS, "alert_id", "transaction_id", "alert_timestamp"),
        collect_rows(TRANSACTIONS, "transaction_id", "transaction_timestamp"),
    )
    expected_rows = [
        (
            alert_id,
            flagged_transaction_id,
            alert_time,
            transaction_time,
            int((alert_time - transaction_time).total_seconds()),
        )
        for (alert_id, flagged_transaction_id, alert_time), (
            transaction_id,
            transaction_time,
        ) in candidate_pairs
        if flagged_transaction_id
        and alert_time
        and transaction_time
        and flagged_transaction_id == transaction_id
        and transaction_time <= alert_time <= transaction_time + timedelta(7)
    ]
    assert expected_rows
    assert bag(alerts.matches_table(lake).read()) == bag(expected_rows)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_duplicates_are_reduced_before_reaching_state_store(spark, lake, tmp_path):
    source_df = spark.range(90_000).selectExpr("IF(id % 3000 = 0, id, NULL) AS id")
    source_df.write.parquet(str(tmp_path / "copies"))
    table = lake.table("silver", "distinct")
    deduplicated_df = deduplicate_stream(
        read_parquet_stream(spark, str(tmp_path / "copies"), source_df.schema)
    )
    query = start_stream(
        lake, "distinct", deduplicated_df, table.append_once, every=None
    )
    query.awaitTermination()

    assert bag(table.read()) == bag(source_df.distinct())
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )
