"""End-to-end tests for the lakehouse pipeline: tables, failures, restarts and CLI."""

from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.bronze.deliveries import loaded_table
from ledgerloom.catalogue import QUERIES
from ledgerloom.definitions import PACKAGE_ROOT, SqlDefinitions
from ledgerloom.gold.layer import read_gold
from ledgerloom.incremental.batches import control_table

DEFINITIONS = SqlDefinitions(PACKAGE_ROOT)


def _snapshot_files(lake, *layers):
    return {
        (path, path.stat().st_mtime_ns)
        for layer in layers
        for path in Path(lake.root, layer).rglob("*")
    }


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(
        ["query", "key_readiness_check", odd_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6
