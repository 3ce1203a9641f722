"""Helpers for building test data and comparing results."""

import io
import json
import tempfile
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrameWriter

from ledgerloom.sources import files


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_df(spark, schema, *rows: dict):
    """Create a DataFrame from ``rows``, filling omitted columns with null."""
    return spark.createDataFrame(list(rows), schema)


def _comparable(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    if isinstance(value, float):
        return "NaN" if value != value else round(value, 10)
    return value


def bag(rows) -> Counter:
    """Convert a DataFrame or an iterable of tuples to a multiset for order-independent comparison."""
    if hasattr(rows, "toArrow"):
        rows = (row.values() for row in rows.toArrow().to_pylist())
    return Counter(tuple(map(_comparable, row)) for row in rows)


def run_sql(sql: str, data_dir: str):
    """Run ``sql`` in DuckDB over the extracts in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_equals_sql(result_df, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the rows returned by ``sql``, which may omit only processing timestamps."""
    columns, expected = run_sql(sql, data_dir)
    assert set(result_df.columns) - set(columns) <= {
        "ingestion_timestamp",
        "check_timestamp",
        "quarantined_at",
    }
    actual = bag(result_df.select(columns))
    expected = bag(expected)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (
        actual == expected
    ), f"In {data_dir}, rows such as {missing[:3]} are missing and {extra[:3]} are extra"


def get_physical_plan(rows) -> str:
    """Return the physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    return plan.getvalue()


def read_declared_columns(directory: Path) -> dict[str, str]:
    """Each query's columns in order and with their types, from the ``query_columns.txt`` of ``folder``."""
    return dict(
        line.split(": ")
        for line in (directory / "query_columns.txt").read_text().splitlines()
    )


def format_columns(rows) -> str:
    """Format a DataFrame's column names and types to match `read_declared_columns`."""
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


@contextmanager
def plans_of_writes():
    """Yield a list that captures the physical plan of every Parquet write within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def shuffle_writes(spark):
    """Yield a counter of the shuffle ``rows`` and ``bytes`` written by jobs in the block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            context.applicationAttemptId(),
            spark._jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as events:
            for event in map(json.loads, events):
                if metrics := event.get("Task Metrics", {}).get(
                    "Shuffle Write Metrics"
                ):
                    totals.update(
                        rows=metrics["Shuffle Records Written"],
                        bytes=metrics["Shuffle Bytes Written"],
                    )


@contextmanager
def stopping_before_publishing(table_path_suffix: str):
    """Make writes to the table matching ``table_path_suffix`` fail after writing data files but before committing."""
    original_create_text = files.create_text

    def create_text_or_fail(spark, path, text):
        if f"{table_path_suffix}/_listings/" in path:
            raise InterruptedError(f"Stopped before publishing {table_path_suffix}")
        original_create_text(spark, path, text)

    with mock.patch.object(files, "create_text", create_text_or_fail):
        yield


@contextmanager
def settings(spark, overrides: dict):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def unreadable(rows):
    """Temporarily corrupt the Parquet files backing ``rows`` so that any attempt to read them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in rows.inputFiles())
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
