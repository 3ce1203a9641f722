"""Near-duplicate detection using SimHash (Charikar, 2002) with deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment
differs by at most one bit, so it matches once that bit is masked as a wildcard. Each fingerprint is indexed under
all 64 such signatures, and only fingerprints that share one are compared, with no false negatives. At ``k = 4`` a
signature has 20 or 21 bits, versus 13 with five exact-match segments, so buckets are about 200 times smaller.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerloom.execution import materialise
from ledgerloom.llm.locators import extract_doc_id, to_hex, locator, lookup_by_locator
from ledgerloom.llm.ragged import Ragged, lengths_to_offsets, ranges, split_words
from ledgerloom.llm.tasks import map_chunks, text_or_empty
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import skew_aware_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Buckets with more fingerprints than this skip the self-join and are compared in blocks of about `BLOCK_SIZE`.
HOT_BUCKET_THRESHOLD = 16
BLOCK_SIZE = 2048
_COMPARISON_BATCH_SIZE = 128
_TEXT_CHUNK_BYTES = 1 << 20


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    A shingle is ``shingle_words`` consecutive words (or all words of a shorter text), ASCII-lowercased and joined
    with single spaces. A text with no words has fingerprint zero.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    padded = Ragged.from_arrow(words).ending_with(ord(" "))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    widths = np.minimum(np.diff(offsets)[nonempty_rows], shingle_words)
    shingle_counts = np.diff(offsets)[nonempty_rows] - widths + 1
    first_words = ranges(offsets[nonempty_rows], shingle_counts)
    starts = padded.offsets[first_words]
    ends = padded.offsets[first_words + widths.repeat(shingle_counts)] - 1
    buffer = padded.values.tobytes()
    hashes = np.array(
        [
            xxh64_intdigest(buffer[a:b], HASH_SEED)
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )

    # Each sum counts two bit positions at once, one in each 32-bit half of the integer.
    bit_counts = np.empty((len(nonempty_rows), 2, 32), np.uint32)
    hash_offsets = lengths_to_offsets(shingle_counts)[:-1]
    for bit in range(32):
        bit_counts[:, :, bit] = (
            np.add.reduceat(hashes >> bit & 0x1_0000_0001, hash_offsets)
            .view("<u4")
            .reshape(-1, 2)
        )
    result = np.zeros(len(texts), "<i8")
    result[nonempty_rows] = np.packbits(
        bit_counts > shingle_counts[:, None, None] // 2, bitorder="little"
    ).view("<i8")
    return result


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (hexadecimal), ``component_id`` (the group's
    smallest id), ``locator`` and ``winner`` (the locator of the group's first document). Null, empty and blank texts
    have fingerprint zero, which is matched like any other. ``component_id`` is null only if all ids in the group are
    null. Other columns are ignored, and empty input produces no rows.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch):
        return chunk["locator"], compute_fingerprints(chunk["text"], shingle_words)

    texts_df = documents.select(locator(), text_or_empty())
    hashed_df = materialise(
        map_chunks(
            texts_df, fingerprint_chunk, "locator string, bits long", _TEXT_CHUNK_BYTES
        ),
        "simhash",
    )
    distinct_df = materialise(
        hashed_df.groupBy("bits").agg(F.min("locator").alias("first")), "fingerprints"
    )

    edges_df = build_similarity_edges(distinct_df.select("bits"), max_distance)
    components_df = connected_components(
        edges_df.select(to_hex("bits"), to_hex("other")).toDF("node", "neighbour")
    )
    linked_df = materialise(
        distinct_df.join(components_df, to_hex("bits") == col("node")).drop("node"),
        "linked",
    )
    canonical_df = linked_df.groupBy("component").agg(F.min("first").alias("winner"))
    grouped_df = skew_aware_join(
        linked_df, {"component": canonical_df}, row_id="bits"
    ).select("bits", "winner")
    lookup_df = distinct_df.join(grouped_df, "bits", "left").select(
        "bits", coalesce("winner", "first").alias("winner")
    )
    return skew_aware_join(hashed_df, {"bits": lookup_df}, row_id="locator").select(
        extract_doc_id("locator").alias("doc_id"),
        to_hex("bits").alias("fingerprint"),
        extract_doc_id("winner").alias("component_id"),
        "locator",
        "winner",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`: the first document, with all its columns."""
    groups_df = find_near_duplicate_groups(documents, shingle_words, max_distance)
    return lookup_by_locator(documents, groups_df.filter("locator = winner"))


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build edges (``bits``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct. ``hot_bucket_threshold`` and ``block_size`` only affect where comparisons
    run, not which fingerprints are compared.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("A distance between fingerprints is from 0 to 64 bits")
    segments = _segment_bit_ranges(max_distance)
    # Repartition first: each fingerprint explodes into 64 rows, so one input file is far too much for one task.
    partitioned_df = fingerprints.repartition(
        int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bits"
    )
    signatures_df = partitioned_df.selectExpr(
        "bits",
        f"explode(array({', '.join(_signature_expressions(segments))})) AS signature",
    )
    hot_buckets_df = materialise(
        signatures_df.groupBy("signature")
        .count()
        .filter(col("count") > hot_bucket_threshold),
        "crowded-buckets",
    )
    with_counts_df = skew_aware_join(
        signatures_df, {"signature": hot_buckets_df}, row_id="bits"
    )

    small_buckets_df = with_counts_df.filter("count IS NULL").select(
        "signature", "bits"
    )
    diff_bits = col("bits").bitwiseXOR(col("other"))
    verified_df = (
        small_buckets_df.join(
            small_buckets_df.withColumnRenamed("bits", "other"), "signature"
        )
        .filter((col("bits") < col("other")) & (bit_count(diff_bits) <= max_distance))
        .filter(col("signature") % 64 == _first_shared_wildcard(diff_bits, segments))
    )
    return verified_df.select("bits", "other").unionByName(
        _build_hot_bucket_edges(with_counts_df.dropna(), max_distance, block_size)
    )


def _segment_bit_ranges(max_distance: int) -> list[range]:
    """Return the bit positions of each segment. At least two segments are used so that a signature fits in a long."""
    n_segments = max(max_distance // 2 + 1, 2)
    return [
        range(64 * segment // n_segments, 64 * (segment + 1) // n_segments)
        for segment in range(n_segments)
    ]


def _signature_expressions(segments: list[range]) -> Iterator[str]:
    """Yield a SQL expression for each of the 64 bits: its segment with that bit masked, then its 6-bit position."""
    for segment in segments:
        for wildcard in segment:
            mask = (1 << len(segment)) - 1 - (1 << wildcard - segment.start)
            yield f"shiftleft(shiftright(bits, {segment.start}) & {mask}L, 6) | {wildcard}L"


def _first_shared_wildcard(diff_bits: Column, segments: list[range]) -> Column:
    """Return the wildcard bit of a pair's first shared signature, used to deduplicate pairs that share several."""
    candidates = []
    for segment in segments:
        segment_diff = shiftright(diff_bits, segment.start).bitwiseAND(
            (1 << len(segment)) - 1
        )
        position = bit_count(greatest(segment_diff - 1, lit(0)))
        candidates.append(when(bit_count(segment_diff) <= 1, segment.start + position))
    return coalesce(*candidates)


def _build_hot_bucket_edges(
    members: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Hash-partition each hot bucket into blocks and build edges independently for each pair of blocks (a tile)."""
    blocks_df = (
        members.withColumn("blocks", ceil(col("count") / block_size))
        .groupBy("signature", "blocks", pmod(xxhash64("bits"), "blocks").alias("block"))
        .agg(collect_list("bits").alias("members"))
    )
    tiles_df = (
        blocks_df.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy("signature", least("block", "partner"), greatest("block", "partner"))
        .agg(flatten(collect_list("members")).alias("members"))
    )

    def build_tile_edges(chunk: pa.RecordBatch):
        edges = [np.empty((0, 2), np.uint64)]
        for tile in chunk["members"]:
            edges.extend(
                _build_spanning_edges(
                    np.sort(tile.values.to_numpy().view(np.uint64)), max_distance
                )
            )
        return np.unique(np.concatenate(edges), axis=0).view(np.int64).T

    return map_chunks(
        tiles_df.select("members"), build_tile_edges, "bits long, other long"
    )


def _build_spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield edges from the first fingerprint of each connected component to the rest, using breadth-first search.

    This produces fewer edges than fingerprints, regardless of graph density.
    """

    def compute_adjacency(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(left[:, None] ^ right) <= max_distance

    degrees = [
        compute_adjacency(
            fingerprints[i : i + _COMPARISON_BATCH_SIZE], fingerprints
        ).sum(axis=1)
        - 1
        for i in range(0, len(fingerprints), _COMPARISON_BATCH_SIZE)
    ]
    unvisited = fingerprints[np.concatenate(degrees) > 0]
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            is_neighbour = compute_adjacency(
                frontier[:_COMPARISON_BATCH_SIZE], unvisited
            ).any(axis=0)
            neighbours = unvisited[is_neighbour]
            unvisited = unvisited[~is_neighbour]
            frontier = np.concatenate([frontier[_COMPARISON_BATCH_SIZE:], neighbours])
            yield np.column_stack([np.full_like(neighbours, root), neighbours])
