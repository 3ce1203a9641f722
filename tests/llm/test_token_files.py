"""Tests for subword encoding and round-tripping token IDs through bit-packed files."""

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import queries, subwords, token_files
from tests.llm.corpus import EDGE_CASE_ROWS, unpack_token_ids, generate_text
from tests.support import bag


@pytest.mark.parametrize("memo_bytes", [0, subwords.MEMO_BYTES])
@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_regardless_of_cache_size(
    monkeypatch, name, memo_bytes
):
    monkeypatch.setattr(subwords, "MEMO_BYTES", memo_bytes)
    path = subwords.get_tokenizer_path(name)
    encoder = subwords.SubwordEncoder(path, end_id=1)
    reference_tokenizer = Tokenizer.from_file(path)
    unicode_texts = [
        f"{char} {char}b{char}, A{char}{chr(ord(char) + 1)}."
        for char in map(chr, range(0x600))
    ]
    for texts in (
        [text or "" for _, text in EDGE_CASE_ROWS],
        [""],
        [generate_text(1, 500), generate_text(2, 500)],
        unicode_texts,
    ):
        ids = encoder.encode(pa.array(texts))
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
            for text in texts
        ]
        assert [ids[row].tolist() for row in range(len(ids))] == expected


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_every_width(bits):
    for count in (0, 1, 7, 8, 1001):
        ids = np.random.default_rng(bits).integers(0, 2**bits, count)
        packed = token_files.pack_bits(ids, bits)
        assert len(packed) == -(-count * bits // 8)
        assert token_files.unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_sample_documents_round_trip_in_doc_id_order(
    spark, sample_dir, sample_texts, library_ids, as_if_large
):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(library_ids(text), "<u4")
        expected.append((doc_id, offset, len(ids), crc32(ids.tobytes())))
        offset += len(ids)
    assert bag(queries.bit_packed_token_files(spark, sample_dir)) == bag(expected)


def test_edge_case_rows_are_stored_with_contiguous_offsets(
    spark, odd_documents, encoder, library_ids, tmp_path, as_if_large
):
    token_files.write_token_files(odd_documents, encoder, str(tmp_path))
    (tmp_path / "shards" / "0000000-00000-lost.ids").write_bytes(
        b"left by an attempt that never finished"
    )
    rows = sorted(
        token_files.read_token_files(spark, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    assert bag((row.doc_id, *unpack_token_ids(row.token_ids)) for row in rows) == bag(
        (i, *library_ids(t)) for i, t in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_reads_arbitrary_ranges_of_non_byte_aligned_ids(spark, library_ids, tmp_path):
    text, end_id = generate_text(1, 60_000), 70_000
    encoder = subwords.SubwordEncoder(
        subwords.get_tokenizer_path(queries.WORD_TOKENIZER), end_id
    )
    token_files.write_token_files(
        spark.createDataFrame([(1, text)], ["doc_id", "text"]), encoder, str(tmp_path)
    )
    expected = [*library_ids(text)[:-1], end_id]
    shard_name = token_files.read_manifest(spark, str(tmp_path)).first().file_name
    assert len(expected) > token_files.BLOCK_IDS
    assert (tmp_path / "shards" / shard_name).stat().st_size < len(
        expected
    ) * 17 / 8 + 100
    with token_files.open_token_file(str(tmp_path), shard_name) as shard:
        assert shard.bits == 17
        for seed in range(50):
            start, stop = sorted(
                random.Random(seed).choices(range(len(expected) + 1), k=2)
            )
            assert shard.ids(start, stop).tolist() == expected[start:stop]
        with pytest.raises(IndexError):
            shard.ids(0, len(expected) + 1)


def test_path_without_scheme_resolves_consistently_with_spark(
    spark, encoder, library_ids, tmp_path
):
    output_dir = tmp_path / "token ids, année 1"
    relative_path = os.path.relpath(output_dir)
    token_files.write_token_files(
        spark.createDataFrame([(1, "two words")], ["doc_id", "text"]),
        encoder,
        relative_path,
    )
    assert {entry.name for entry in output_dir.iterdir()} == {"manifest", "shards"}
    assert unpack_token_ids(
        token_files.read_token_files(spark, relative_path).first().token_ids
    ) == library_ids("two words")


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="complete"):
        token_files.TokenFile(pa.BufferReader(bytes(100)))


def test_empty_input_round_trips(spark, no_documents, encoder, tmp_path):
    token_files.write_token_files(no_documents, encoder, str(tmp_path))
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
