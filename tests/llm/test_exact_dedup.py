"""Tests for the minimal perfect hash, and for exact deduplication against SQL and brute-force references."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import concat, length, lit, sha2

from ledgerloom.definitions import PACKAGE_ROOT, SqlDefinitions
from ledgerloom.llm import exact_dedup, queries
from ledgerloom.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA
from tests.support import assert_equals_sql, bag


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 65, 20_000])
def test_hash_is_perfect_and_minimal(count):
    keys, unknown_keys = np.random.default_rng(count).integers(
        2**64, size=(2, count, 4), dtype=np.uint64
    )
    keys[: count // 2, :3] = 0
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert set(perfect_hash.slots(unknown_keys)) <= set(range(-1, count))
    assert perfect_hash.words.nbytes * 8 <= 4 * count + 256


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([[1], [2], [1]], np.uint64))


def test_sample_duplicate_groups_match_sql(spark, sample_dir):
    sql = SqlDefinitions(PACKAGE_ROOT).sql("exact_duplicate_groups")
    assert_equals_sql(
        queries.exact_duplicate_groups(spark, sample_dir), sql, sample_dir
    )


def test_edge_case_rows_produce_one_result_per_document(odd_documents, as_if_large):
    groups_df = exact_dedup.find_duplicate_groups(odd_documents, shard_digests=2)
    expected = []
    for doc_id, text in set(EDGE_CASE_ROWS):
        member_ids = [
            other_id
            for other_id, other_text in EDGE_CASE_ROWS
            if normalise_whitespace(other_text) == normalise_whitespace(text)
        ]
        keep_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(member_ids),
                doc_id == keep_id,
                sha256(normalise_whitespace(text).encode()).hexdigest(),
            )
        )
    assert bag(
        groups_df.select("doc_id", "keep_id", "group_size", "kept", "digest")
    ) == bag(expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = [
        "a b",
        "c d",
        "a\t\x0b b",
        "e f",
        "c\nd",
        "e  f",
        "a\xa0b",
        "long one",
        "LONG ONE",
        "LONG \r\x0cONE",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(2)
    groups_df = exact_dedup.find_duplicate_groups(
        docs_df, digest=lambda text: sha2(length(text).cast("string"), 256)
    )
    expected = zip(
        range(10), [0, 1, 0, 3, 1, 3, 6, 7, 8, 8], [2, 2, 2, 2, 2, 2, 1, 1, 2, 2]
    )
    assert bag(groups_df.select("doc_id", "keep_id", "group_size")) == bag(expected)


def test_saved_index_deduplicates_new_batch(spark, tmp_path):
    history_df = spark.range(100, 200, numPartitions=2).selectExpr(
        "id AS doc_id", "concat('text ', id % 50) AS text"
    )
    exact_dedup.DigestIndex.build(history_df, shard_digests=30).save(
        str(tmp_path / "index")
    )
    index = exact_dedup.DigestIndex.load(spark, str(tmp_path / "index"))
    batch_df = spark.createDataFrame(
        [(1, "text  7"), (2, "new"), (3, "new"), (4, "text 50")], SCHEMA
    ).coalesce(1)
    result_df = exact_dedup.match_history(batch_df, history_df, index).select(
        "doc_id", "keep_id", "kept", "in_history"
    )
    assert bag(result_df) == bag(
        [
            (1, 107, False, True),
            (2, 2, True, False),
            (3, 2, False, False),
            (4, 4, True, False),
        ]
    )

    probes_df = spark.range(500).select(
        sha2(concat(lit("text "), "id"), 256).alias("digest")
    )
    assert index.look_up(probes_df, probes_per_task=20).count() == 50


def test_drop_duplicates_keeps_one_row_per_text(odd_documents):
    deduplicated_df = exact_dedup.drop_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(
        set(EDGE_CASE_ROWS) - {(2, ""), (None, None)}
    )


def test_empty_input_returns_no_rows(no_documents):
    assert exact_dedup.drop_duplicates(no_documents).collect() == []
