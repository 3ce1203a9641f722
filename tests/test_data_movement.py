"""Tests that jobs on tables too large to broadcast avoid shuffling most rows and still return the same results."""

import pytest

from ledgerloom.analytics import estimates, queries
from ledgerloom.entities import TRANSACTIONS
from ledgerloom.execution import materialise
from ledgerloom.operators import sieve
from ledgerloom.operators.dedup import deduplicate_by_rank
from ledgerloom.operators.joins import join_lookup_groups
from ledgerloom.operators.keys import key_counts
from ledgerloom.operators.merge import look_up, upsert
from ledgerloom.silver.layer import store_silver
from ledgerloom.silver.records import dedup_ranking, standardise
from ledgerloom.sources.key_ranges import OPEN_FILES_SETTING
from tests.support import bag, settings, shuffle_writes

ROW_COUNT = 40_000


@pytest.fixture(autouse=True)
def small_limits(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "100",
            "spark.sql.files.maxPartitionBytes": "512k",
        },
    ):
        yield


@pytest.fixture
def payments(spark, tmp_path):
    """Create a synthetic transactions extract in ``tmp_path``. A few IDs are null or duplicated with different values."""
    column_exprs = {
        "transaction_id": "IF(id % 5000 = 1, NULL, format_string('T%06d', IF(id % 200 = 0, id + 2, id)))",
        "transaction_timestamp": "string(timestamp_seconds(1700000000 + id * 37))",
        "amount": "double(id % 977)",
        "status": "IF(id % 7 = 0, NULL, ' success')",
        "source_system": "md5(string(id))",
    }
    columns = (
        f"{column_exprs.get(column, 'string(id % 3)')} AS {column}"
        for column in TRANSACTIONS.columns
    )
    path = str(tmp_path / f"{TRANSACTIONS.extract}.parquet")
    spark.range(ROW_COUNT).selectExpr(*columns).write.parquet(path)
    return spark.read.parquet(path)


def _deduplicate_with_full_sort(transactions_df):
    return deduplicate_by_rank(
        standardise(transactions_df, TRANSACTIONS),
        [TRANSACTIONS.key],
        dedup_ranking(TRANSACTIONS),
    )


def _make_notes(ids_df, text):
    columns = "format_string('T%06d', id) AS id", f"md5(id || '{text}') AS note"
    return materialise(ids_df.selectExpr(*columns), "notes")


@pytest.mark.parametrize("words", [1, 16, sieve.MAX_WORDS])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    keys_df = spark.range(0, 1000, 10).selectExpr("int(nullif(id, 0)) AS key")
    candidate_rows, unmatched_rows = map(
        bag, sieve.split_by_bloom_filter(df, keys_df, ["key"])
    )
    assert candidate_rows + unmatched_rows == bag(df)
    assert candidate_rows >= bag(df.filter("id % 10 = 0"))


def test_sparse_upsert_avoids_full_table_shuffle(spark, lake):
    table = lake.table("silver", "notes")
    unchanged_rows = bag(
        table.replace(_make_notes(spark.range(ROW_COUNT), "old")).filter(
            "right(id, 2) <> '00'"
        )
    )
    for text in ("first", "second"):
        updates_df = _make_notes(spark.range(0, ROW_COUNT + 1000, 100), text)
        with shuffle_writes(spark) as shuffle_metrics:
            upsert(table, updates_df, ["id"])
        assert bag(table.read()) == unchanged_rows + bag(updates_df)
        assert shuffle_metrics["rows"] < ROW_COUNT / 2
    assert all(
        table.ranges().holding(table.read([range_id])) == [range_id]
        for range_id in (0, 7, 15)
    )
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


@pytest.mark.parametrize(
    ("owner", "most_rows"), [("account DIV 2", ROW_COUNT), ("id % 997", 3 * ROW_COUNT)]
)
def test_grouped_lookup_matches_left_joins_and_shuffles_less_for_correlated_keys(
    spark, owner, most_rows
):
    accounts_df = spark.range(ROW_COUNT).selectExpr(
        "id", "nullif(IF(id % 3 = 0, id % 2000, id % 100), 0) AS account"
    )
    fact_df = materialise(
        accounts_df.selectExpr("*", f"nullif({owner}, 5) AS owner"), "rows"
    )
    lookups = {
        key: spark.range(900).selectExpr(
            f"nullif(id, 9) AS {key}", f"'{key}' || id AS about_{key}"
        )
        for key in ("account", "owner")
    }
    expected_df = fact_df.join(lookups["account"], "account", "left").join(
        lookups["owner"], "owner", "left"
    )
    with shuffle_writes(spark) as shuffle_metrics:
        actual = bag(
            join_lookup_groups(fact_df, lookups, row_id="id", keys_from=fact_df).select(
                expected_df.columns
            )
        )
    assert actual == bag(expected_df)
    assert shuffle_metrics["rows"] < most_rows


def test_sparse_key_lookup_avoids_full_table_shuffle(spark, lake):
    table = lake.table("silver", "notes")
    requested_df = _make_notes(spark.range(0, ROW_COUNT, 100), "old")
    table.replace(_make_notes(spark.range(ROW_COUNT), "old"))
    with shuffle_writes(spark) as shuffle_metrics:
        assert bag(look_up(table, requested_df, "id")) == bag(requested_df)
    assert shuffle_metrics["rows"] < ROW_COUNT / 10


def test_counting_sequential_keys_avoids_full_shuffle(spark):
    notes_df = _make_notes(spark.range(ROW_COUNT), "old")
    with shuffle_writes(spark) as shuffle_metrics:
        assert bag(key_counts(notes_df, "id")) == bag([(ROW_COUNT, ROW_COUNT, 0)])
    assert shuffle_metrics["rows"] < ROW_COUNT / 5


def test_key_counts_are_exact_for_any_key_format(spark):
    keys = [
        "",
        "0",
        "00",
        "1",
        "T",
        "T0",
        "T9",
        "T:",
        "T/",
        "T1 ",
        "T1",
        "T10",
        "t1",
        "é1",
        "T١",
        "😀",
        "😀7",
        None,
    ]
    df = spark.createDataFrame([(key,) for key in keys * 2], "id string")
    assert bag(key_counts(df, "id")) == bag([(2 * len(keys), len(keys) - 1, 2)])
    assert bag(key_counts(df.limit(0), "id")) == bag([(0, 0, 0)])


def test_silver_load_shuffles_only_duplicate_records(spark, lake, payments):
    with shuffle_writes(spark) as baseline_metrics:
        expected = bag(_deduplicate_with_full_sort(payments))
    with shuffle_writes(spark) as shuffle_metrics:
        store_silver(lake, payments, TRANSACTIONS)
    assert (
        bag(lake.table("silver", TRANSACTIONS.name).read().select(TRANSACTIONS.columns))
        == expected
    )
    assert shuffle_metrics["bytes"] < baseline_metrics["bytes"] / 3


@pytest.mark.parametrize(
    ("name", "codec"), [("transactions", "zstd"), ("customers", "snappy")]
)
def test_only_large_tables_use_zstd_compression(spark, lake, name, codec):
    table = lake.table("silver", name)
    initial_files = table.replace(_make_notes(spark.range(100), "old")).inputFiles()
    upsert(table, _make_notes(spark.range(5), "new"), ["id"])
    assert all(
        path.endswith(f".{codec}.parquet")
        for path in initial_files + table.read().inputFiles()
    )


def test_approx_active_customers_avoids_full_sort(spark, payments, tmp_path):
    with shuffle_writes(spark) as baseline_metrics:
        expected = bag(
            estimates.active_customers(_deduplicate_with_full_sort(payments))
        )
    with shuffle_writes(spark) as shuffle_metrics:
        assert bag(queries.approx_active_customers(spark, str(tmp_path))) == expected
    assert shuffle_metrics["bytes"] < baseline_metrics["bytes"] / 3


def test_approx_amount_quantiles_avoids_full_sort(spark, payments, tmp_path):
    with shuffle_writes(spark) as baseline_metrics:
        expected = bag(
            estimates.estimate_amount_quantiles(_deduplicate_with_full_sort(payments))
        )
    with shuffle_writes(spark) as shuffle_metrics:
        assert bag(queries.approx_amount_quantiles(spark, str(tmp_path))) == expected
    assert shuffle_metrics["bytes"] < baseline_metrics["bytes"] / 3
