"""Tests for merging and upserting rows into stored tables."""

import pytest

from ledgerloom.operators.keys import DuplicateKeyError
from ledgerloom.operators.merge import look_up, merge_into, upsert, upsert_by_rank
from ledgerloom.sources.tables import Table
from tests.support import bag, unreadable

SCHEMA = "id string, city string, score int"
STORED_ROWS = [("a", "Ash", 1), ("b", "Birch", 2), (None, "Nowhere", 3)]


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with one row per file, at a path that requires URL encoding."""
    target = Table(spark, str(tmp_path / "my table é"))
    for row in STORED_ROWS:
        target.append(spark.createDataFrame([row], SCHEMA).coalesce(1))
    return target


def test_upsert_overwrites_with_nulls_inserts_and_is_idempotent(spark, table):
    changes = [("a", None, 7), ("A", "Alder", 8), (None, "Somewhere", 9)]
    for _ in range(2):
        upsert(table, spark.createDataFrame(changes, SCHEMA), ["id"])
        assert bag(table.read()) == bag([*changes, STORED_ROWS[1]])


def test_upsert_preserves_columns_missing_from_source(spark, table):
    upsert(
        table,
        spark.createDataFrame([(7, "a"), (8, "c")], "score int, id string"),
        ["id"],
    )
    assert bag(table.read()) == bag([("a", "Ash", 7), ("c", None, 8), *STORED_ROWS[1:]])


def test_upsert_rejects_duplicate_source_keys_without_modifying_table(spark, table):
    files_before = set(table.read().inputFiles())
    with pytest.raises(DuplicateKeyError, match="'z'"):
        upsert(
            table,
            spark.createDataFrame(
                [("a", "New", 0), ("z", "Twice", 0), ("z", "Twice", 0)], SCHEMA
            ),
            ["id"],
        )
    assert set(table.read().inputFiles()) == files_before


def _make_sequential_rows(spark, start, stop, city):
    return spark.range(start, stop).selectExpr(
        "format_string('T%05d', id) AS id", f"'{city}' AS city"
    )


def test_upsert_of_recent_keys_prunes_older_range_partitions(spark, lake):
    table = lake.table("silver", "ranged")
    upsert(table, _make_sequential_rows(spark, 0, 4000, "Old"), ["id"])
    files_before = set(table.read().inputFiles())
    older_ranges_df = table.read(range(12))
    with unreadable(older_ranges_df):
        upsert(table, _make_sequential_rows(spark, 3990, 4010, "New"), ["id"])
        assert (
            look_up(
                table, _make_sequential_rows(spark, 3980, 4020, "Any"), "id"
            ).count()
            == 30
        )

    assert (
        len(files_before) == 16
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert sum("key_range=" in path for path in table.superseded_paths()) == 1
    assert bag(table.read()) == bag(_make_sequential_rows(spark, 0, 3990, "Old")) + bag(
        _make_sequential_rows(spark, 3990, 4010, "New")
    )


def test_table_is_repartitioned_when_last_key_range_grows(spark, lake):
    table = lake.table("silver", "growing")
    for start, stop in ((0, 100), (100, 20_000), (20_000, 20_001)):
        upsert(table, _make_sequential_rows(spark, start, stop, "Elm"), ["id"])
    assert table.read().count() == 20_001
    assert table.read([len(table.ranges().bounds)]).count() < 3000


def test_source_row_replaces_target_row_only_if_ranked_higher(spark, table):
    source_rows = [
        ("a", "Worse", 0),
        ("b", "Better", 5),
        ("b", "Best", 6),
        ("c", "New", 0),
    ]
    upsert_by_rank(
        table, spark.createDataFrame(source_rows, SCHEMA), ["id"], ["-score"]
    )
    assert bag(table.read()) == bag([STORED_ROWS[0], STORED_ROWS[2], *source_rows[2:]])


def test_merge_callback_can_delete_rows(spark, table):
    merge_into(
        table,
        spark.createDataFrame(STORED_ROWS[:2], SCHEMA),
        ["id"],
        lambda matches: matches.filter("score > 1"),
    )
    assert bag(table.read()) == bag(STORED_ROWS[1:])
