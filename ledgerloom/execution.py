"""Helpers for multi-step jobs: shared scratch storage, materialisation, caching and concurrent writes."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")
R = TypeVar("R")

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder inside the shared one that ``spark.checkpoint.dir`` points to.

    A local session without that setting gets a temporary folder. A cluster must name one, since
    its executors do not share a disk.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerloom-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/ledgerloom/{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. ``codec`` defaults to the session's setting.

    This truncates lineage, makes the result resilient to executor loss and provides accurate size
    statistics for choosing downstream join strategies.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=codec)
    _scratch_folders.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that `materialise` created inside this context.

    Any DataFrame that depends on them must be written or collected before the context exits.
    """
    created_paths: list[str] = []
    token = _scratch_folders.set(created_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in created_paths:
            files.delete_folder(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows``, which also provides accurate size statistics, and unpersist on exit."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on the underlying files or cached blocks."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing is to be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


def map_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently, one per item, so small tables do not queue behind large ones.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], R]) -> list[R]:
    """Run zero-argument callables concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
