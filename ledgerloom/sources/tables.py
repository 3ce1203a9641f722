"""Parquet tables with atomic commits, so that readers never see a partial write.

Every write is a regular Spark write to a new subdirectory of the table. It is then committed by creating a small
manifest that lists the table's current directories. A job can therefore safely stop at any point, or read the table
it is replacing. Nothing is overwritten or deleted. Each table expects one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.execution import new_scratch_path
from ledgerloom.sources import files
from ledgerloom.sources.key_ranges import KeyRanges, parse_range_id

# These tables account for nearly all of a lakehouse's storage.
BULK_TABLES = ("transactions", "passed_transactions", "transaction_analytics")


def codec_for(table_name: str) -> str | None:
    """Return the Zstandard codec for `BULK_TABLES`, or None for other tables.

    Other tables keep the session's codec because Spark chooses broadcast joins based on file size.
    """
    return "zstd" if table_name in BULK_TABLES else None


class Table:
    """A table stored under ``path``. It exists once its first write is committed."""

    def __init__(self, spark: SparkSession, path: str, codec: str | None = None):
        self.spark = spark
        self.path = path
        self.codec = codec
        self._newest_listings = partial(
            files.last_to_first, spark, f"{path}/_listings", ".json"
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._newest_listings())

    def ranges(self) -> KeyRanges | None:
        """Return the table's key ranges, or None if it is not range-partitioned."""
        return (
            KeyRanges(**range_spec)
            if (range_spec := self._listing().get("ranges"))
            else None
        )

    def read(self, range_ids: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``range_ids``. Later writes do not affect the result."""
        manifest = self._listing()
        if not manifest:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        paths = [
            path
            for path in manifest["paths"]
            if range_ids is None or parse_range_id(path) in range_ids
        ]
        return self._scan(paths, StructType.fromJson(manifest["schema"]))

    @contextmanager
    def replacing(
        self, df: DataFrame, ranges: KeyRanges | None = None, *audit_columns: str
    ) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the staged rows, then replace the table with them unless the block raises.

        ``audit_columns`` are available in the yielded DataFrame but excluded from the committed schema.
        """
        paths = self._write(df, ranges)
        schema = df.drop(*audit_columns).schema if audit_columns else df.schema
        yield self._scan(paths, df.schema)
        range_spec = ranges and {"key": ranges.key, "bounds": ranges.bounds}
        self._publish(
            self._listing(), paths=paths, schema=schema.jsonValue(), ranges=range_spec
        )

    def replace(self, df: DataFrame, ranges: KeyRanges | None = None) -> DataFrame:
        """Replace the table with ``df``, partitioned by ``ranges`` if given, and return the stored rows."""
        with self.replacing(df, ranges) as stored_df:
            return stored_df

    def replace_ranges(self, range_ids: Collection[int], df: DataFrame) -> None:
        """Replace the partitions in ``range_ids`` with ``df``, leaving other partitions unchanged."""
        manifest = self._listing()
        unchanged_paths = [
            path for path in manifest["paths"] if parse_range_id(path) not in range_ids
        ]
        ranges = KeyRanges(**manifest["ranges"]).for_rewriting(self.read(range_ids))
        self._publish(manifest, paths=unchanged_paths + self._write(df, ranges))

    def append(self, df: DataFrame, **metadata: int) -> DataFrame:
        """Atomically append ``df``, matching columns by name, and return the appended rows as stored.

        Appending clears the table's range partitioning.
        """
        manifest = self._listing()
        if manifest:
            schema = StructType.fromJson(manifest["schema"])
            if set(df.columns) != set(schema.names):
                raise ValueError(
                    f"{self.path} has the columns {schema.names}, not {df.columns}"
                )
            df = df.to(schema.toNullable())
        paths = manifest.get("paths", []) + self._write(df, None)
        self._publish(
            manifest, paths=paths, schema=df.schema.jsonValue(), ranges=None, **metadata
        )
        return self._scan(paths[-1:], df.schema)

    def append_once(self, df: DataFrame, micro_batch: int) -> None:
        """Append a micro-batch idempotently, skipping a committed batch that Spark replays after a restart."""
        last_batch_id = self._listing().get("micro_batch", -1)
        if micro_batch < last_batch_id:
            raise ValueError(
                f"{self.path} is ahead of the checkpoint of the stream that feeds it"
            )
        if micro_batch > last_batch_id:
            self.append(df, micro_batch=micro_batch)

    def superseded_paths(self) -> list[str]:
        """Return the unreferenced data directories and old manifests, which can be expired between runs."""
        unreferenced_paths = files.list_paths_excluding(
            self.spark, self.path, self._listing().get("paths", [])
        )
        return unreferenced_paths + sorted(self._newest_listings())[:-1]

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )

    def _write(self, df: DataFrame, ranges: KeyRanges | None) -> list[str]:
        subdir = f"data-{uuid.uuid4().hex}"
        if ranges:
            return [
                f"{subdir}/{name}"
                for name in ranges.write(df, f"{self.path}/{subdir}", self.codec)
            ]
        df.write.parquet(f"{self.path}/{subdir}", compression=self.codec)
        return [subdir]

    def _listing(self) -> dict:
        return next(
            (
                json.loads(files.read_text(self.spark, path))
                for path in self._newest_listings()
            ),
            {},
        )

    def _publish(self, manifest: dict, **updates) -> None:
        """Commit the next version of ``manifest`` with ``updates`` applied.

        Manifests are nested in directories of 10,000 and 100 versions, so finding the latest avoids a full listing.
        """
        version = manifest.get("number", 0) + 1
        path = f"{self.path}/_listings/from-{version // 10_000:06d}/{version // 100:08d}/{version:010d}.json"
        files.create_text(
            self.spark, path, json.dumps({**manifest, **updates, "number": version})
        )


class Lakehouse:
    """The tables under one output directory, laid out as ``<root>/<layer>/<table>``."""

    LAYERS = (
        "raw",
        "bronze",
        "silver",
        "gold",
        "analytics",
        "quarantine",
        "audit",
        "control",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lakehouse":
        """Return an empty lakehouse in the session's shared scratch directory, for jobs with no output directory."""
        return cls(spark, new_scratch_path(spark, "lakehouse"))

    def create_layers(self) -> None:
        """Create any missing layer directories."""
        for layer in self.LAYERS:
            files.make_folder(self.spark, f"{self.root}/{layer}")

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to the table ``name`` in ``layer``, whether or not it exists yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", codec_for(name))

    def tables(self) -> list[Table]:
        """List every table that has been written to."""
        names_by_layer = {
            layer: files.list_names(self.spark, f"{self.root}/{layer}")
            for layer in self.LAYERS
        }
        return [
            self.table(layer, name)
            for layer in names_by_layer
            for name in names_by_layer[layer]
        ]
