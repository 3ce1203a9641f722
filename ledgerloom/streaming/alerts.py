"""Streaming alert jobs. Results are independent of input order, micro-batch boundaries and restarts."""

from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.entities import ALERTS, CUSTOMERS, MERCHANTS, TRANSACTIONS, Entity
from ledgerloom.execution import cached, materialise, releasing_scratch
from ledgerloom.gold.marts import flagged_alerts
from ledgerloom.operators.dedup import deduplicate_stream, deduplicate_by_rank
from ledgerloom.operators.joins import skew_aware_join
from ledgerloom.operators.merge import look_up, merge_into
from ledgerloom.operators.sieve import prefilter_by_key
from ledgerloom.silver.records import dedup_ranking, standardise
from ledgerloom.sources.tables import Lakehouse, Table
from ledgerloom.streaming.runner import append_all, start_stream

QUEUE_COLUMNS = """
    alert_id alert_timestamp severity case_status customer_id customer_risk_rating transaction_id
    transaction_amount merchant_id merchant_risk_rating is_high_priority involves_high_risk_party
""".split()


def queue_table(lake: Lakehouse) -> Table:
    """Return the table of alerts that are high priority or involve a high-risk party."""
    return lake.table("gold", "alert_queue")


def maintain_queue(
    lake: Lakehouse, raw_alerts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich the ``raw_alerts`` stream from the silver tables in ``lake`` and merge urgent alerts into the queue.

    The highest-ranked record for each alert is stored in a separate table. A higher-ranked record can therefore
    insert, update or delete a queue entry, and a lower-ranked one arriving later cannot undo that. Each micro-batch
    first looks up the few silver rows it references, scanning only their key ranges, and all joins use that subset.
    """
    keys = [ALERTS.key]
    alerts_table = lake.table("silver", "live_alerts")

    def look_up_silver(
        entity: Entity, keys_df: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        return cached(
            look_up(
                lake.table("silver", entity.name),
                keys_df.dropna(subset=entity.key),
                entity.key,
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with (
            cached(
                deduplicate_by_rank(batch_df, keys, dedup_ranking(ALERTS))
            ) as incoming_alerts,
            cached(
                _deduplicate_with_stored(alerts_table, incoming_alerts)
            ) as current_alerts,
            look_up_silver(TRANSACTIONS, keys_df=current_alerts) as transactions,
            look_up_silver(CUSTOMERS, keys_df=current_alerts) as customers,
            look_up_silver(MERCHANTS, keys_df=transactions) as merchants,
        ):
            enriched_alerts = flagged_alerts(
                current_alerts, transactions, customers, merchants
            ).select(QUEUE_COLUMNS)
            urgent_alerts = enriched_alerts.filter(
                "is_high_priority = 1 OR involves_high_risk_party = 1"
            )
            merge_into(alerts_table, current_alerts, keys, lambda _: current_alerts)
            merge_into(queue_table(lake), current_alerts, keys, lambda _: urgent_alerts)

    return start_stream(
        lake, "maintain_queue", standardise(raw_alerts, ALERTS), process_batch, every
    )


def _deduplicate_with_stored(alerts_table: Table, incoming_df: DataFrame) -> DataFrame:
    existing_df = (
        look_up(alerts_table, incoming_df, ALERTS.key)
        if alerts_table.exists()
        else incoming_df.limit(0)
    )
    return deduplicate_by_rank(
        incoming_df.unionByName(existing_df), [ALERTS.key], dedup_ranking(ALERTS)
    )


def matches_table(lake: Lakehouse) -> Table:
    """Return the table of alerts matched to their preceding transactions, with the ``lag_seconds`` between them."""
    return lake.table("gold", "alert_matches")


def match_transactions(
    lake: Lakehouse,
    alerts: DataFrame,
    transactions: DataFrame,
    max_lag: timedelta = timedelta(days=7),
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Join two raw streams and store each alert raised within ``max_lag`` after its transaction.

    Either side may arrive arbitrarily late, so there is no watermark. Inputs are deduplicated first to avoid
    join fan-out. The distinct IDs and timestamps seen so far are kept in two state tables. Each micro-batch
    joins its transactions to all alerts, and its alerts to transactions from earlier batches, so every pair
    is emitted exactly once. ``max_lag`` must not change after the stream is first started.
    """
    max_lag_seconds = int(max_lag.total_seconds())
    payment_events = (
        standardise(transactions, TRANSACTIONS)
        .select("transaction_id", "transaction_timestamp")
        .dropna()
    )
    alert_events = standardise(alerts, ALERTS).select(
        "alert_id", "transaction_id", "alert_timestamp"
    )
    alert_events = alert_events.dropna(subset=["transaction_id", "alert_timestamp"])
    alert_state, payment_state = (
        lake.table("control", name) for name in ("seen_alerts", "seen_transactions")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch(lake.spark), cached(batch_df):
            tagged_df = batch_df.withColumn("micro_batch", lit(batch_id).cast("long"))
            new_alerts = tagged_df.dropna(subset="alert_timestamp").drop(
                "transaction_timestamp"
            )
            new_payments = tagged_df.dropna(subset="transaction_timestamp").drop(
                "alert_id", "alert_timestamp"
            )
            append_all(
                lake, {alert_state: new_alerts, payment_state: new_payments}, batch_id
            )
            previous_payments = payment_state.read().filter(
                col("micro_batch") < batch_id
            )
            matches = _join_alerts_to_payments(
                _find_match_candidates(alert_state.read(), new_payments),
                new_payments,
                max_lag_seconds,
            ).unionByName(
                _join_alerts_to_payments(
                    new_alerts,
                    _filter_by_id_range(previous_payments, new_alerts),
                    max_lag_seconds,
                )
            )
            matches_table(lake).append_once(matches, batch_id)

    events = deduplicate_stream(
        alert_events.unionByName(payment_events, allowMissingColumns=True)
    )
    return start_stream(
        lake,
        "match_transactions",
        events,
        process_batch,
        every,
        state_partitions=state_partitions,
    )


def _filter_by_id_range(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter ``state_df`` to the transaction ID range of ``incoming_df``, so predicate pushdown can skip files."""
    [(min_id, max_id)] = incoming_df.agg(
        F.min(TRANSACTIONS.key), F.max(TRANSACTIONS.key)
    ).collect()
    return state_df.filter(col(TRANSACTIONS.key).between(lit(min_id), lit(max_id)))


def _find_match_candidates(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return prefilter_by_key(
        _filter_by_id_range(state_df, incoming_df), incoming_df, TRANSACTIONS.key
    )


def _join_alerts_to_payments(
    alerts: DataFrame, payments: DataFrame, max_lag_seconds: int
) -> DataFrame:
    """Join each alert to payments with the same transaction ID made at most ``max_lag_seconds`` before it.

    Timestamps are bucketed into intervals of four times the maximum lag. Each alert joins only the buckets that
    overlap its lookback window, and skewed buckets are salted. This spreads a hot transaction ID across many
    tasks, whether its records span a long period or are concentrated in a short one.
    """

    def to_time_bucket(epoch_seconds: Column) -> Column:
        return floor(epoch_seconds / max(4 * max_lag_seconds, 1))

    alert_time = unix_seconds("alert_timestamp")
    payment_time = unix_seconds("transaction_timestamp")
    join_key = concat_ws(":", "period", TRANSACTIONS.key).alias("slot")
    lag = alert_time - payment_time
    lookback_buckets = explode(
        sequence(
            to_time_bucket(alert_time - max_lag_seconds), to_time_bucket(alert_time)
        )
    )
    alerts = materialise(alerts.withColumn("period", lookback_buckets), "alerts")
    payments = prefilter_by_key(payments, alerts, TRANSACTIONS.key).withColumn(
        "period", to_time_bucket(payment_time)
    )
    keyed_payments = payments.select(
        join_key, "transaction_id", "transaction_timestamp"
    )
    lookup = {"slot": alerts.select(join_key, "alert_id", "alert_timestamp")}
    return (
        skew_aware_join(
            keyed_payments,
            lookup,
            "inner",
            row_id=struct("transaction_id", "transaction_timestamp"),
        )
        .filter(lag.between(0, max_lag_seconds))
        .select(
            "alert_id",
            "transaction_id",
            "alert_timestamp",
            "transaction_timestamp",
            lag.alias("lag_seconds"),
        )
    )
