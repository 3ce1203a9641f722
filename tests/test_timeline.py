"""Compare SCD2 histories and as-of joins with brute-force results, using a skewed key that spans many partitions."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.operators.timeline import as_of_join, build_scd2_history
from tests.support import bag

STATE_SCHEMA = "key string, valid_from long, colour string"
EVENT_SCHEMA = "id long, key string, at long"


def _generate_states(change_rate: float) -> list[tuple]:
    rng = random.Random(3)
    states = []
    for key, state_count in {"a": 1, "b": 4, "hot": 400, "y": 30, "z": 2}.items():
        colour = None
        for valid_from in [None if key != "y" else 5, *range(10, state_count * 10, 10)]:
            colour = (
                rng.choice(["red", "blue", None])
                if rng.random() < change_rate
                else colour
            )
            states.append((key, valid_from, colour))
    return states


def _brute_force_versions(states):
    for key in {state[0] for state in states}:
        key_states = [state for state in states if state[0] == key]
        changes = key_states[:1] + [
            current
            for previous, current in zip(key_states, key_states[1:])
            if current[2] != previous[2]
        ]
        end_times = [valid_from for _, valid_from, _ in changes[1:]] + [None]
        for version, ((_, valid_from, colour), valid_to) in enumerate(
            zip(changes, end_times), start=1
        ):
            yield key, version, colour, valid_from, valid_to, valid_to is None


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.9])
def test_scd2_history_matches_brute_force(spark, as_if_large, change_rate):
    states = _generate_states(change_rate)
    result_df = build_scd2_history(
        spark.createDataFrame(states[::-1], STATE_SCHEMA), "key", ["colour"]
    )
    assert bag(result_df) == bag(_brute_force_versions(states))


def _brute_force_as_of(events, states):
    for event_id, key, event_time in events:
        candidate_states = [
            (valid_from, colour)
            for state_key, valid_from, colour in states
            if None not in (key, event_time)
            and state_key == key
            and (valid_from is None or valid_from <= event_time)
        ]
        yield event_id, key, event_time, *(
            candidate_states[-1] if candidate_states else (None, None)
        )


def test_as_of_join_matches_brute_force(spark, as_if_large):
    rng = random.Random(5)
    states = [*_generate_states(0.9), (None, None, "ownerless")]
    keys = ["a", "a", "a", "b", "hot", "hot", "y", "unknown", None]
    events = [
        (event_id, rng.choice(keys), rng.choice([None, -1, 5, 10, rng.randrange(4500)]))
        for event_id in range(1500)
    ]
    history_df = spark.createDataFrame(states, STATE_SCHEMA)
    result_df = as_of_join(
        spark.createDataFrame(events, EVENT_SCHEMA),
        history_df,
        "key",
        "at",
        row_id="id",
    )
    assert bag(result_df) == bag(_brute_force_as_of(events, states))


def test_events_with_same_key_and_timestamp_span_multiple_partitions(
    spark, as_if_large
):
    events_df = spark.range(8000).selectExpr("id", "'hot' AS key", "15L AS at")
    history_df = spark.createDataFrame(
        [("hot", 10, "red"), ("hot", 20, "blue")], STATE_SCHEMA
    )
    partition_counts_df = (
        as_of_join(events_df, history_df, "key", "at", row_id="id")
        .groupBy(spark_partition_id(), "colour")
        .count()
    )
    assert {row.colour for row in partition_counts_df.collect()} == {"red"}
    assert partition_counts_df.count() >= 4
