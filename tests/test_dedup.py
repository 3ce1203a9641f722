"""Tests for the survivorship rules used in deduplication."""

import pytest

from ledgerloom.entities import BRANCHES, CUSTOMERS, ENTITIES, TRANSACTIONS
from ledgerloom.operators.dedup import deduplicate_by_rank, rank_by_recency
from ledgerloom.silver import records
from ledgerloom.sources.extracts import read_extract
from tests.support import bag, make_df, get_physical_plan, utc


def _get_surviving_record(spark, entity, *rows):
    [row] = records.standardise_and_deduplicate(
        make_df(spark, entity.raw_schema, *rows), entity
    ).collect()
    return {
        column: value for column, value in row.asDict().items() if value is not None
    }


def test_prefers_customer_with_country_over_more_complete_record(spark):
    record_without_country = {
        "state": "S",
        "city": "C",
        "kyc_status": "K",
        "risk_rating": "R",
        "customer_segment": "G",
    }
    assert _get_surviving_record(
        spark, CUSTOMERS, record_without_country, {"country": "X"}
    ) == {"country": "X"}


def test_completeness_is_scored_after_standardisation(spark):
    invalid_record = {"transaction_timestamp": "?", "amount": 1e18}
    assert _get_surviving_record(
        spark, TRANSACTIONS, invalid_record, {"channel": " "}
    ) == {"channel": ""}


def test_tie_break_selects_smallest_row_nulls_last_without_merging_rows(spark):
    duplicates = (
        {"city": "A", "state": "A"},
        {"branch_name": "😀", "city": "A"},
        {"branch_name": "～", "state": "Z"},
    )
    assert _get_surviving_record(spark, BRANCHES, *duplicates) == {
        "branch_name": "～",
        "state": "Z",
    }


def test_null_timestamps_rank_last(spark):
    rows = [
        ("k", "a", None),
        ("k", "c", utc(1960, 1, 1)),
        ("k", "b", utc(1950, 1, 1)),
        (None, "z", None),
    ]
    deduplicated_df = deduplicate_by_rank(
        spark.createDataFrame(rows, "key string, value string, at timestamp"),
        ["key"],
        rank_by_recency("at"),
    )
    assert bag(deduplicated_df) == bag([rows[1], rows[3]])


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_deduplication_is_independent_of_order_partitioning_and_repeated_rows(
    spark, odd_dir, entity
):
    raw_df = read_extract(spark, odd_dir, entity)
    duplicated_df = raw_df.union(raw_df).repartition(7)
    assert bag(records.standardise_and_deduplicate(duplicated_df, entity)) == bag(
        records.standardise_and_deduplicate(raw_df, entity)
    )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark, odd_dir):
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(
        records.read_trusted(spark, odd_dir, TRANSACTIONS)
    ).split("Exchange")
    assert "partial_min" in pre_shuffle_plan
    assert "partial_min" not in post_shuffle_plan
