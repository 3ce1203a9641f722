"""Tests that sequence packing preserves every token, needs little padding and groups related documents."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from ledgerloom.llm import bm25, packing, queries
from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.subwords import with_subwords
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, unpack_token_ids, generate_text
from tests.support import bag

TOPICS = [
    "red green blue pink",
    "cat dog cow hen",
    "one two six ten",
    "oak elm fir ash",
    "sun moon star sky",
]


def validate_and_group_sequences(pieces, window):
    """Group pieces by sequence in offset order, asserting that they are contiguous from zero and fit the window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= window - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_every_sample_token_is_packed_exactly_once(
    spark, sample_dir, sample_texts, library_ids
):
    pieces = queries.retrieval_packed_pieces(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: np.array(library_ids(text), "<u4")
        for doc_id, text in sample_texts.items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        packed_counts.total()
        / len(validate_and_group_sequences(pieces, packing.WINDOW))
        > 0.995 * packing.WINDOW
    )


def test_scores_match_bm25_formula(spark, encoder, library_ids):
    texts = [generate_text(seed, 5 + seed, TOPICS[seed % 5]) for seed in range(20)]
    encoded_df = with_subwords(
        spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(2), encoder
    )
    docs = list(map(library_ids, texts))
    index = bm25.InvertedIndex(
        Ragged.from_lists(docs, encoder.dtype),
        bm25.CorpusStatistics.of(encoded_df, encoder),
    )

    def score_term(term, doc):
        doc_freq = sum(term in other for other in docs)
        idf = max(math.log((len(docs) - doc_freq + 0.5) / (doc_freq + 0.5)), 0)
        length_norm = bm25.K1 * (
            1 - bm25.B + bm25.B * len(doc) / np.mean([len(other) for other in docs])
        )
        return idf * doc.count(term) * (bm25.K1 + 1) / (doc.count(term) + length_norm)

    for query_id in (0, 7, 19):
        expected = [
            sum(score_term(term, doc) for term in set(docs[query_id])) for doc in docs
        ]
        assert index.scores(query_id) == pytest.approx(expected, rel=1e-5)


def test_packing_groups_by_topic_regardless_of_partitioning(spark, encoder):
    rng = np.random.default_rng(0)
    rows = [
        (doc_id, " ".join(rng.choice(TOPICS[doc_id % 5].split(), 9)))
        for doc_id in range(500)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    pieces = packing.pack(
        docs_df.coalesce(1), encoder, window=64, shard_tokens=1500
    ).collect()
    sequences = validate_and_group_sequences(pieces, 64).values()
    assert (
        np.mean(
            [
                len({piece.doc_id % 5 for piece in sequence}) == 1
                for sequence in sequences
            ]
        )
        > 0.85
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 4
    assert bag(
        packing.pack(docs_df.repartition(3), encoder, window=64, shard_tokens=1500)
    ) == bag(pieces)


def test_duplicate_texts_do_not_skew_shards(spark, encoder):
    duplicates_df = spark.range(3000, numPartitions=2).selectExpr(
        "id AS doc_id", "'one two six ten' AS text"
    )
    pieces = packing.pack(
        duplicates_df, encoder, window=64, shard_tokens=1500
    ).collect()
    shard_sizes = Counter(
        piece.sequence_id >> 32 for piece in pieces for _ in range(piece.length)
    )
    assert shard_sizes.total() == 15_000 and max(shard_sizes.values()) < 2000


def test_all_edge_case_rows_are_packed_and_assembled(
    odd_documents, encoder, library_ids
):
    packed_df = packing.pack(odd_documents, encoder, window=100, shard_tokens=20_000)
    pieces = packed_df.collect()
    actual = [
        (piece.doc_id, *pair)
        for piece in pieces
        for pair in enumerate(unpack_token_ids(piece.token_ids), piece.start)
    ]
    assert Counter(actual) == Counter(
        (doc_id, *pair)
        for doc_id, text in EDGE_CASE_ROWS
        for pair in enumerate(library_ids(text))
    )

    sequences = validate_and_group_sequences(pieces, 100)
    assembled = packing.assemble_sequences(packed_df, pad_id=7, window=100).collect()
    assert len(assembled) == len(sequences)
    for row in assembled:
        ids = [
            token
            for piece in sequences[row.sequence_id]
            for token in unpack_token_ids(piece.token_ids)
        ]
        assert unpack_token_ids(row.token_ids) == ids + [7] * (
            0 if len(ids).bit_count() == 1 else 100 - len(ids)
        )
        assert row.doc_ids == [piece.doc_id for piece in sequences[row.sequence_id]]


def test_empty_input_returns_no_pieces(no_documents, encoder):
    assert packing.pack(no_documents, encoder).collect() == []
