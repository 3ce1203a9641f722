"""Tests for scratch space, caching and concurrent jobs."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest

from ledgerloom.execution import (
    cached,
    map_concurrently,
    materialise,
    releasing_scratch,
    new_scratch_path,
)
from ledgerloom.sources import files
from tests.support import bag, get_physical_plan


def _session(master: str, checkpoint_dir: str | None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = _session("yarn", "hdfs:///shared/")
    first = new_scratch_path(session, "job")
    second = new_scratch_path(session, "job")
    assert first != second
    assert first.startswith("hdfs:///shared/ledgerloom/job-")


@pytest.mark.parametrize("path", ["/shared/two words", "file:/shared/two words"])
def test_resolve_uri_uses_default_filesystem_scheme(spark, path):
    assert urlsplit(files.resolve_uri(spark, path))[:3] == (
        "file",
        "",
        "/shared/two%20words",
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(_session(master, None), "job")


def test_local_session_falls_back_to_temp_dir():
    assert Path(new_scratch_path(_session("local[2]", None), "job")).parents[1].is_dir()


def test_materialise_truncates_lineage(spark):
    materialised_df = materialise(
        spark.range(10).groupBy().sum("id").toDF("total"), "test"
    )
    assert bag(materialised_df) == bag([(45,)])
    assert "Aggregate" not in get_physical_plan(materialised_df)


def test_cache_is_released_after_failure(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def run_job(divisor):
        results.append(10 // divisor)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_job, range(20))
    assert len(results) == 19


def test_releasing_scratch_deletes_only_dirs_created_in_context(spark):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = materialise(spark.range(3), "kept")
    with releasing_scratch(spark):
        paths = map_concurrently(
            spark,
            lambda label: get_scratch_dir(materialise(outer_df, label)),
            ["one", "two"],
        )
        assert all(path.exists() for path in paths)
    assert outer_df.count() == 3 and not any(path.exists() for path in paths)
