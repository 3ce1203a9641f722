"""Range-partition a table by key, so that a job touching a few keys reads and writes only their partitions.

IDs are assigned in roughly chronological order and corrections mostly affect recent IDs, so they span few ranges.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from ledgerloom.execution import estimated_bytes, fits_broadcast
from ledgerloom.sources import files

MIN_RANGES, MAX_RANGES = 16, 256
SAMPLED_KEYS_PER_RANGE = 32
FOLDER_COLUMN = "key_range"
# Skip the shuffle by range if a full input split would produce at most this many files without it.
MAX_FILES_PER_SPLIT = 128
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_BYTES_PER_KEY = 16

_writer_config_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()


def range_count(spark: SparkSession) -> int:
    """Return the target number of key ranges: one per core, clamped between `MIN_RANGES` and `MAX_RANGES`."""
    return min(max(spark.sparkContext.defaultParallelism, MIN_RANGES), MAX_RANGES)


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on ``key``, where each value in ``bounds`` is the inclusive lower bound of a range.

    Range 0 holds nulls and keys below the first bound. If ``regroup`` is true, rows are shuffled by range
    before writing. Otherwise, each task writes its rows without a shuffle.
    """

    key: str
    bounds: list[str]
    regroup: bool = True

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> KeyRanges:
        """Estimate ranges with roughly equal key counts from a small sample. ``rows`` should be stored or cached."""
        num_ranges = range_count(rows.sparkSession)
        keys_df = rows.select(col(key).cast("string")).dropna()
        sample_size = num_ranges * SAMPLED_KEYS_PER_RANGE
        key_hash = xxhash64(key)
        sampled_df = keys_df.filter(
            key_hash % (estimated_bytes(keys_df) // (sample_size * _BYTES_PER_KEY) + 1)
            == 0
        )
        sampled_keys = sorted(
            {value for (value,) in sampled_df.orderBy(key_hash).take(sample_size)}
        )
        step = max(-(-len(sampled_keys) // num_ranges), 1)
        return cls(key, sampled_keys[step::step])

    def holding(self, rows: DataFrame) -> list[int]:
        """Return the sorted IDs of the ranges that contain the keys in ``rows``."""
        return sorted(
            range_id
            for (range_id,) in rows.select(self._number(0, len(self.bounds)))
            .distinct()
            .collect()
        )

    def for_rewriting(self, source_df: DataFrame) -> KeyRanges:
        """Adapt these ranges for rows mostly read directly from ``source_df``, shuffling only to avoid small files."""
        if fits_broadcast(source_df):
            return self
        num_files = (
            source_df.select(spark_partition_id(), self._number(0, len(self.bounds)))
            .distinct()
            .count()
        )
        split_bytes = (
            source_df.sparkSession._jsparkSession.sessionState()
            .conf()
            .filesMaxPartitionBytes()
        )
        return replace(
            self,
            regroup=num_files * split_bytes
            > MAX_FILES_PER_SPLIT * estimated_bytes(source_df),
        )

    def write(self, rows: DataFrame, path: str, codec: str | None = None) -> list[str]:
        """Write ``rows`` to ``path``, partitioned by key range, and return the partition directory names."""
        df = rows.withColumn(FOLDER_COLUMN, self._number(0, len(self.bounds)))
        if self.regroup:
            df.hint("rebalance", FOLDER_COLUMN).write.partitionBy(
                FOLDER_COLUMN
            ).parquet(path, compression=codec)
        else:
            with _concurrent_writer_settings(rows.sparkSession):
                df.write.partitionBy(FOLDER_COLUMN).parquet(path, compression=codec)
        return files.list_names(rows.sparkSession, path)

    def _number(self, low: int, high: int) -> Column:
        """Build a binary search expression that finds a row's range ID between ``low`` and ``high``, inclusive."""
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_upper_half = col(self.key).cast("string") >= self.bounds[mid]
        return when(in_upper_half, self._number(mid + 1, high)).otherwise(
            self._number(low, mid)
        )


def parse_range_id(partition_path: str) -> int:
    """Parse the range ID from the path of a partition written by `KeyRanges.write`."""
    return int(partition_path.rpartition(f"{FOLDER_COLUMN}=")[2])


@contextmanager
def _concurrent_writer_settings(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that tasks do not have to sort their rows by range.

    The setting is unset when the last overlapping write ends. A user-configured limit is left unchanged.
    """
    with _writer_config_lock:
        manages_setting = (
            _active_writers[spark] > 0
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(OPEN_FILES_SETTING, MAX_RANGES + 1)
            _active_writers[spark] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _writer_config_lock:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
