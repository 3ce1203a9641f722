"""Exact deduplication against a historical corpus, using a minimal perfect hash of its digests.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null is treated
as empty. The distinct SHA-256 digests of the history are hash-partitioned into shards, each with its own perfect
hash. A slot stores the full digest, to rule out false positives, and the locator of the first document with that
digest (the canonical document, in column ``winner``). A document whose digest is in the index maps to that canonical
document. Unmatched documents are deduplicated among themselves. In both cases, a document is dropped only after a
byte-for-byte comparison with the retained one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from ledgerloom.execution import materialise
from ledgerloom.llm.locators import extract_doc_id, locator, lookup_by_locator
from ledgerloom.llm.perfect_hash import PerfectHash
from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.tasks import (
    select_id_and_text,
    map_groups,
    ship_library,
    text_or_empty,
)
from ledgerloom.operators.joins import skew_aware_join

DIGESTS_PER_SHARD = 1 << 16

# Hashes a text column to a 64-character hex digest.
DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def _normalise_text() -> Column:
    """Collapse whitespace runs. The regex skips single spaces, which are by far the most common and need no change."""
    return regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def _build_digest_entries(documents: DataFrame, digest: DigestFunction) -> DataFrame:
    """Return each distinct ``locator`` and ``digest`` pair, with its row count in ``rows``."""
    hashed = documents.select(locator(), digest(_normalise_text()).alias("digest"))
    return materialise(
        hashed.groupBy("locator", "digest").agg(count("*").alias("rows")), "digests"
    )


def _min_locator_by(entries: DataFrame, group_column: str) -> DataFrame:
    return entries.groupBy(group_column).agg(F.min("locator").alias("winner"))


def _with_key_and_shard(digests: DataFrame, num_shards: int) -> DataFrame:
    return digests.withColumns(
        {"key": unhex("digest"), "shard": pmod(xxhash64("digest"), lit(num_shards))}
    )


def _keys_to_uint64(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_arrow(
        pa.chunked_array(keys).combine_chunks(), "<u8"
    ).values.reshape(-1, 4)


@dataclass(frozen=True)
class DigestIndex:
    """Index of historical digests, stored as one row per shard. Build it once and reuse it across batches."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        history: DataFrame,
        digest: DigestFunction = sha256,
        shard_digests: int = DIGESTS_PER_SHARD,
    ) -> DigestIndex:
        """Index the ``doc_id`` and ``text`` of ``history``, with up to roughly ``shard_digests`` digests per shard."""
        return cls.of_entries(_build_digest_entries(history, digest), shard_digests)

    @classmethod
    def of_entries(cls, entries: DataFrame, shard_digests: int) -> DigestIndex:
        """Build an index from precomputed ``locator`` and ``digest`` columns."""
        num_shards = entries.count() // shard_digests + 1

        def build_shard(shard: int, batches: Iterator[pa.RecordBatch]):
            shard_entries = pa.concat_batches(list(batches))
            keys = _keys_to_uint64(shard_entries["key"])
            perfect_hash = PerfectHash.build(keys)
            slot_order = np.argsort(perfect_hash.slots(keys))
            canonical_locators = pa.ListArray.from_arrays(
                [0, len(keys)], shard_entries["winner"].take(slot_order)
            )
            words = perfect_hash.words.tobytes()
            slot_keys = keys[slot_order].tobytes()
            yield [shard], [num_shards], [perfect_hash.level_sizes], [words], [
                slot_keys
            ], canonical_locators

        schema = "shard long, shards long, level_sizes array<long>, words binary, keys binary, winners array<string>"
        sharded = _with_key_and_shard(
            _min_locator_by(entries, "digest"), num_shards
        ).drop("digest")
        return cls(
            materialise(
                map_groups(sharded, "shard", [], build_shard, schema), "digest-index"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def look_up(
        self, entries: DataFrame, probes_per_task: int = 4 * DIGESTS_PER_SHARD
    ) -> DataFrame:
        """Return ``digest`` and ``winner`` for each distinct digest in ``entries`` that is found in the index.

        If ``entries`` is much larger than the history, each shard is replicated and its probes are salted across the
        replicas using the ``lane`` column.
        """

        def probe_shard(probes: pa.Table, index_shard: pa.Table) -> pa.Table:
            if not len(probes) or not len(index_shard):
                return pa.schema(
                    {"digest": pa.string(), "winner": pa.string()}
                ).empty_table()
            perfect_hash = PerfectHash(
                index_shard["level_sizes"][0].as_py(),
                np.frombuffer(index_shard["words"][0].as_py(), "<u8"),
            )
            keys = _keys_to_uint64(probes["key"])
            slots = perfect_hash.slots(keys)
            is_match = (slots >= 0) & (
                _keys_to_uint64(index_shard["keys"])[slots] == keys
            ).all(axis=1)
            canonical_locators = index_shard["winners"][0].values.take(slots[is_match])
            return pa.table(
                {
                    "digest": probes["digest"].filter(is_match),
                    "winner": canonical_locators,
                }
            )

        ship_library(entries.sparkSession)
        num_shards = self.table.agg(F.max("shards")).first()[0] or 1
        num_replicas = entries.count() // (num_shards * probes_per_task) + 1
        salt = pmod(F.hash("digest"), lit(num_replicas))
        probes = _with_key_and_shard(
            entries.select("digest").distinct(), num_shards
        ).withColumn("lane", salt)
        replicas = self.table.withColumn(
            "lane", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(probe_shard, "digest string, winner string")


def match_history(
    documents: DataFrame,
    history: DataFrame,
    index: DigestIndex | None = None,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Deduplicate new ``documents`` against ``history`` and each other. History takes precedence regardless of id.

    The output matches `find_duplicate_groups`, except that ``group_size`` counts only new rows. Pass a prebuilt
    ``index`` if available; ``history`` is then read only to verify matches against the canonical texts.
    """
    texts = select_id_and_text(documents).unionByName(select_id_and_text(history))
    return _resolve_duplicates(
        _build_digest_entries(documents, digest),
        index or DigestIndex.build(history, digest),
        texts,
    )


def find_duplicate_groups(
    documents: DataFrame,
    history_fraction: float = 0.5,
    digest: DigestFunction = sha256,
    shard_digests: int = DIGESTS_PER_SHARD,
) -> DataFrame:
    """Group exact duplicates within a corpus, keeping the smallest ``doc_id`` in each group.

    Indexes the ``history_fraction`` of documents with the smallest ids, then looks up all documents. The fraction
    does not affect which are kept. Returns one row per document: ``doc_id``, ``keep_id`` (the retained document),
    ``group_size``, the ``kept`` flag, ``digest``, ``in_history`` (whether the digest is indexed) and ``locator``.

    Rows with the same id and text are one document, but each counts towards ``group_size``. Rows that share only an
    id are evaluated separately, and one is kept among those with matching texts. Null ids sort last. Other columns
    are ignored, and empty input returns no rows.
    """
    entries = _build_digest_entries(documents, digest)
    cutoff_id = entries.agg(
        percentile_approx(extract_doc_id("locator"), history_fraction)
    ).first()[0]
    index = DigestIndex.of_entries(
        entries.filter(extract_doc_id("locator") <= lit(cutoff_id)), shard_digests
    )
    return _resolve_duplicates(entries, index, documents)


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Return one row, with all original columns, for each document kept by `find_duplicate_groups`."""
    return lookup_by_locator(documents, find_duplicate_groups(documents).filter("kept"))


def _resolve_duplicates(
    entries: DataFrame, index: DigestIndex, texts: DataFrame
) -> DataFrame:
    matched = materialise(index.look_up(entries), "members")
    unmatched = _min_locator_by(entries, "digest").join(matched, "digest", "left_anti")
    canonical = matched.withColumn("in_history", lit(True)).union(
        unmatched.withColumn("in_history", lit(False))
    )
    candidates = materialise(
        skew_aware_join(entries, {"digest": canonical}, row_id="locator"), "claims"
    )
    corrections = _resolve_hash_collisions(
        candidates.filter("locator <> winner"), texts
    ).withColumnRenamed("winner", "true_winner")
    verified = candidates.join(corrections, "locator", "left").withColumn(
        "winner", coalesce("true_winner", "winner")
    )
    group_sizes = verified.groupBy("winner").agg(F.sum("rows").alias("group_size"))
    return skew_aware_join(
        verified, {"winner": group_sizes}, row_id="locator", measured_on=candidates
    ).select(
        extract_doc_id("locator").alias("doc_id"),
        extract_doc_id("winner").alias("keep_id"),
        "group_size",
        (col("locator") == col("winner")).alias("kept"),
        "digest",
        "in_history",
        "locator",
    )


def _resolve_hash_collisions(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Find ``candidates`` whose text differs from their ``winner``, and assign a new ``winner`` per distinct text."""
    locators = candidates.select(
        explode(array("locator", "winner")).alias("locator")
    ).distinct()
    fetched = (
        texts.select(locator(), "text")
        .join(locators, "locator", "left_semi")
        .dropDuplicates(["locator"])
    )
    contents = materialise(
        fetched.select("locator", _normalise_text().cast("binary").alias("content")),
        "contested",
    )
    candidate_texts = candidates.select("locator", "winner").join(contents, "locator")
    canonical_texts = contents.toDF("winner", "original")
    pairs = skew_aware_join(
        candidate_texts,
        {"winner": canonical_texts},
        row_id="locator",
        measured_on=candidates,
    )
    collisions = materialise(
        pairs.filter("NOT content <=> original").select("locator", "content"),
        "collisions",
    )
    return collisions.join(_min_locator_by(collisions, "content"), "content").select(
        "locator", "winner"
    )
