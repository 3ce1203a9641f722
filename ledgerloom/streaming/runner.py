"""Shared streaming utilities: file sources, checkpoints and triggers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.execution import map_concurrently
from ledgerloom.sources.tables import Lakehouse, Table

# By default, a backlog is processed in micro-batches of about this size, each committed separately.
MICRO_BATCH_BYTES = 64 << 30
# By default, Spark ignores files with a timestamp more than a week older than the newest file.
MAX_FILE_AGE = "36500d"

# These streams do not drop late rows, so state is never evicted and must be stored on disk, not on the heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keep both sides of a stream-stream join in one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_STREAM_START_LOCK = threading.Lock()


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = MICRO_BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that discovers new files in a directory recursively."""
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    batch_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files under ``source_dir`` as a streaming DataFrame.

    For a stream that merges into a large table, pass ``batch_bytes=None``. Each micro-batch then reads all
    available files, so a backlog rewrites the table's files once instead of once per size-limited batch.
    """
    return file_stream_reader(spark, batch_bytes).schema(schema).parquet(source_dir)


def start_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
    *,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch of ``stream_df`` and its ID.

    Progress is checkpointed in the lakehouse under ``name``, so a restarted query resumes from there. The
    last micro-batch may be replayed on restart.

    Args:
        every: the processing-time trigger interval, such as "1 minute". If set, the query runs until it is
            stopped. Otherwise, it processes all available data and terminates.
        state_partitions: the number of state store partitions. Defaults to the session's shuffle partition
            count and cannot be changed after the first run.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, _state_settings(stream_df.sparkSession, state_partitions):
        return writer.start(checkpointLocation=f"{lake.root}/_checkpoints/{name}")


def append_all(
    lake: Lakehouse, routes: Mapping[Table, DataFrame], micro_batch_id: int
) -> None:
    """Append each routed DataFrame of a micro-batch to its target table exactly once."""
    map_concurrently(
        lake.spark,
        lambda table: table.append_once(routes[table], micro_batch_id),
        routes,
    )


@contextmanager
def _state_settings(spark: SparkSession, num_partitions: int | None) -> Iterator[None]:
    """Temporarily set the state config for a starting query to copy. An explicitly set provider takes precedence."""
    original = spark.conf.getAll
    overrides = (
        {}
        if STATE_STORE in original
        else {key: original.get(key, value) for key, value in STATE_SETTINGS.items()}
    )
    if num_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if key in original:
                spark.conf.set(key, original[key])
            else:
                spark.conf.unset(key)
