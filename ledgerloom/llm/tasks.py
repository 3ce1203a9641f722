"""Helpers for running NumPy and Arrow code on bounded-size chunks inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.execution import new_scratch_path
from ledgerloom.sources import files

CHUNK_BYTES = 8 << 20

# Output columns in schema order. Each is a list, a NumPy array or an Arrow array.
Columns = Sequence

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, even if it is not installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        files.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.resolve_uri(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(col("doc_id").cast("long"), text_or_empty())


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch ``batches`` into chunks of about ``chunk_bytes``, preserving row order. Rows are never split."""
    _raise_mmap_threshold()
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for sub_batch in _split_batch(batch, chunk_bytes // 4):
            buffer.append(sub_batch)
            buffered_bytes += sub_batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so that glibc reuses smaller blocks instead of page-faulting them in again."""
    np.empty(31 << 20, np.uint8)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _batch_maker(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition of ``rows``, passed as an iterator of chunks."""
    ship_library(rows.sparkSession)
    to_batch = _batch_maker(schema)
    return rows.mapInArrow(
        lambda batches: map(to_batch, func(iter_chunks(batches, chunk_bytes))), schema
    )


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows``."""
    return map_partitions(
        rows, lambda partition: map(func, partition), schema, chunk_bytes
    )


def map_groups(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Group ``rows`` by ``key`` and call ``func`` with each key and its rows in chunks, sorted by ``order_by``.

    Groups must be numbered from zero. They are assigned to partitions round-robin, which, unlike hash
    partitioning, balances the number of groups per task.
    """
    ship_library(rows.sparkSession)
    to_batch = _batch_maker(schema)

    def process_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            to_batch, func(group_key[0].as_py(), iter_chunks(batches, chunk_bytes))
        )

    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = rows.withColumn(key, col(key).cast("int")).repartitionById(
        n_partitions, key
    )
    return (
        partitioned_df.sortWithinPartitions(key, *order_by)
        .groupBy(key)
        .applyInArrow(process_group, schema)
    )


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``rows`` by applying ``func`` to chunks of ``source``.

    ``func`` must return one output row per input row. Existing columns with the same names are replaced. The other
    columns never leave the JVM.
    """
    ship_library(rows.sparkSession)
    to_batch = _batch_maker(schema)

    def compute_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            (pa.record_batch([array], ["source"]) for array in arrays), chunk_bytes
        ):
            yield to_batch(func(chunk["source"])).to_struct_array()

    output_schema = StructType.fromDDL(schema)
    temp_column = temp_column_name()
    # Mark the UDF as nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    result = arrow_udf(compute_columns, output_schema).asNondeterministic()(source)
    fields = {name: col(temp_column)[name] for name in output_schema.names}
    return rows.withColumn(temp_column, result).withColumns(fields).drop(temp_column)


def sum_by_index(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by ``index`` in Spark and return a dense vector. At most ``size`` rows are collected."""
    sums = entries.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return vector
