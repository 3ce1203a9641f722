"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerloom.llm import byte_bpe, queries
from ledgerloom.llm.subwords import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, unpack_token_ids
from tests.support import bag


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return byte_bpe.ByteBpe(ranks)


def test_sample_documents_match_tiktoken_and_round_trip(
    spark, sample_dir, sample_texts, ranks
):
    encode = reference_encoder(ranks)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_texts.items()
        for ids in [np.array(encode(text), "<u4")]
    ]
    assert bag(queries.byte_bpe_round_trip(spark, sample_dir)) == bag(expected)


@pytest.mark.parametrize("seed", range(30))
def test_random_merge_ranks_match_tiktoken(seed):
    """Random ranks let a merge enable lower-ranked merges, and a two-letter alphabet makes merges overlap."""
    rng = random.Random(seed)
    tokens = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25))
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("aaaabbb ", k=rng.randint(0, 60))) for _ in range(100)]
    ids = byte_bpe.ByteBpe(ranks).encode(pa.array(texts))
    assert [ids[i].tolist() for i in range(len(texts))] == list(
        map(reference_encoder(ranks), texts)
    )


def test_unicode_scripts_and_whitespace_match_tiktoken(ranks, vocabulary):
    code_points = [
        *range(0x800),
        *range(0x2000, 0x2100),
        *range(0x3000, 0x3100),
        *range(0x1F600, 0x1F650),
    ]
    texts = [
        f"a{chr(code_point)}b 1{chr(code_point) * 2} {chr(code_point)}  "
        for code_point in code_points
    ]
    ids = vocabulary.encode(pa.array(texts))
    assert [ids[i].tolist() for i in range(len(texts))] == list(
        map(reference_encoder(ranks), texts)
    )


def test_edge_case_rows_round_trip(odd_documents, ranks, vocabulary):
    rows = byte_bpe.decode(
        byte_bpe.encode(odd_documents, vocabulary), vocabulary
    ).collect()
    encode = reference_encoder(ranks)
    assert bag((row.doc_id, row.text) for row in rows) == bag(EDGE_CASE_ROWS)
    for row in rows:
        text = row.text or ""
        assert (unpack_token_ids(row.token_ids), row.n_tokens) == (
            encode(text),
            len(encode(text)),
        )
        assert (row.decoded, row.score) == (text.encode(), "clash")


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, ranks, vocabulary):
    ids = np.array([ranks[b"a"], 2**32 - 1, ranks[b"b"]], "<u4").tobytes()
    df = spark.createDataFrame([(ids,), (None,)], "token_ids binary").coalesce(1)
    assert [row.decoded for row in byte_bpe.decode(df, vocabulary).collect()] == [
        b"ab",
        b"",
    ]


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert byte_bpe.round_trip(no_documents, vocabulary).collect() == []


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        byte_bpe.ByteBpe({b"a": 0})
