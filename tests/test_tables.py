"""Table writes are atomic: readers see only committed data."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgerloom.operators.keys import DuplicateKeyError, replace_if_unique
from ledgerloom.quality.profiles import row_counts
from ledgerloom.sources import files
from tests.support import bag, stopping_before_publishing


@pytest.fixture
def table(spark, lake):
    numbers_table = lake.table("silver", "numbers")
    numbers_table.replace(spark.range(3))
    return numbers_table


def _ids(df):
    return sorted(row.id for row in df.collect())


def test_table_does_not_exist_until_first_commit(spark, lake):
    table = lake.table("gold", "mart")
    with pytest.raises(InterruptedError), stopping_before_publishing("gold/mart"):
        table.replace(spark.range(3))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert _ids(table.read()) == [10, 11, 12]
    assert _ids(snapshot_df) == [0, 1, 2]


def test_failure_in_last_write_task_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.append(
            spark.range(100).selectExpr("IF(id = 99, raise_error('lost'), id) AS id")
        )
    assert _ids(table.read()) == [0, 1, 2]


@pytest.mark.parametrize("repeated", ["1", "bigint(NULL)"])
def test_duplicate_keys_are_not_committed(spark, table, repeated):
    with pytest.raises(DuplicateKeyError):
        replace_if_unique(table, spark.range(2).selectExpr(f"{repeated} AS id"), "id")
    assert _ids(table.read()) == [0, 1, 2]


def test_append_resolves_columns_by_name_and_rejects_schema_mismatch(spark, lake):
    table = lake.table("bronze", "pairs")
    table.append(spark.sql("SELECT 'a' AS one, 'b' AS two"))
    table.append(spark.sql("SELECT 'd' AS two, string(NULL) AS one"))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.sql("SELECT 'e' AS one"))
    assert bag(table.read()) == bag([("a", "b"), (None, "d")])


def test_micro_batch_append_is_idempotent_after_compaction(spark, table):
    table.append_once(spark.range(5, 6), micro_batch=4)
    table.replace(table.read())
    table.append_once(spark.range(5, 6), micro_batch=4)
    assert _ids(table.read()) == [0, 1, 2, 5]
    with pytest.raises(ValueError, match="checkpoint"):
        table.append_once(spark.range(1), micro_batch=0)


def test_superseded_paths_exclude_only_current_data_and_manifest(spark, lake, table):
    [original_data_dir] = Path(table.path).glob("data-*")
    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7))
    *old_manifests, _ = sorted(Path(table.path).rglob("[0-9]*.json"))
    assert list(map(Path, table.superseded_paths())) == [
        original_data_dir,
        *old_manifests,
    ]
    assert [lake_table.path for lake_table in lake.tables()] == [table.path]


def test_finds_latest_manifest_without_scanning_history(spark, table, monkeypatch):
    [first_manifest] = Path(table.path).rglob("[0-9]*.json")
    for version in range(2, 10_001):
        manifest_path = Path(
            table.path,
            f"_listings/from-{version // 10_000:06d}/{version // 100:08d}/{version:010d}.json",
        )
        manifest_path.parent.mkdir(parents=True, exist_ok=True)
        if version < 10_000:
            manifest_path.write_text(
                first_manifest.read_text().replace(
                    '"number": 1', f'"number": {version}'
                )
            )
    table.append(spark.range(3, 4))

    listed_names = []
    original_list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_names.extend(original_list_names(*args))
        or original_list_names(*args),
    )
    assert _ids(table.read()) == [0, 1, 2, 3]
    assert manifest_path.exists() and len(listed_names) < 10


def test_row_counts_include_empty_tables(spark, lake, table):
    lake.table("gold", "nothing").replace(spark.range(0))
    counts_df = row_counts(lake, {"silver": ["numbers"], "gold": ["nothing"]})
    assert bag(counts_df) == bag([("silver", "numbers", 3), ("gold", "nothing", 0)])


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "notes" / "note.txt")
    files.create_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "other")
    assert files.read_text(spark, path) == "é"
    assert files.list_names(spark, str(tmp_path / "notes")) == ["note.txt"]
