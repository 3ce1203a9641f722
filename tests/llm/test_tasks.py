"""Tests for shared operator utilities: chunking, the word table, locators, and shipping the library to executors."""

import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import locators, tasks
from ledgerloom.llm.word_table import WordTable
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import bag, get_physical_plan


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_chunks_preserve_row_order_and_stay_near_target_size(batch_rows):
    texts = ["x" * (50_000 if i == 300 else i % 90) for i in range(1000)]
    chunks = list(
        tasks.iter_chunks(
            pa.table({"text": texts}).to_batches(batch_rows), chunk_bytes=4000
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert sum(chunk.nbytes > 5000 for chunk in chunks) == 1 and len(chunks) < 15


def test_word_table_ids_match_reference_dict():
    rng, table, vocabulary = random.Random(0), WordTable(), [None]
    for count in (0, 10, 100_000, 100_000):
        words = [
            "".join(rng.choices("ab\0é", k=rng.randint(1, 18))) for _ in range(count)
        ]
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        assert table.find(pa.array(words, pa.string())).tolist() == [
            word_to_id.get(word, 0) for word in words
        ]
        word_ids, new_words = table.add(pa.array(words, pa.string()))
        vocabulary += new_words.to_pylist()
        assert [vocabulary[word_id] for word_id in word_ids] == words and len(
            set(vocabulary)
        ) == len(vocabulary) == len(table) + 1


def test_map_groups_streams_each_group_sorted_across_chunks(spark):
    df = spark.range(5000, numPartitions=3).selectExpr(
        "id % 2 AS side", "bigint(hash(id)) AS value"
    )

    def summarise_group(group_key, chunks):
        chunk_values = [chunk["value"].to_pylist() for chunk in chunks]
        yield [group_key], [len(chunk_values) > 1], [
            sum(chunk_values, []) == sorted(sum(chunk_values, []))
        ]

    summary_df = tasks.map_groups(
        df,
        "side",
        ["value"],
        summarise_group,
        "side long, cut boolean, sorted boolean",
        4000,
    )
    assert get_physical_plan(summary_df).count("Exchange") == 1
    assert bag(summary_df) == bag([(0, True, True), (1, True, True)])


def test_ship_library_is_idempotent(spark):
    for _ in range(2):
        tasks.ship_library(spark)
    [archive] = (path for path in spark.sparkContext.listFiles if "/library-" in path)
    assert (
        "ledgerloom/llm/tasks.py"
        in zipfile.ZipFile(archive.removeprefix("file:")).namelist()
    )


def test_locators_sort_by_doc_id_and_round_trip(odd_documents):
    sorted_ids_df = (
        odd_documents.select(locators.locator())
        .orderBy("locator")
        .select(locators.extract_doc_id("locator"))
    )
    assert [doc_id for (doc_id,) in sorted_ids_df.collect()] == [
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
        None,
        None,
    ]


def test_lookup_by_locator_supports_arbitrary_column_names_and_types(spark):
    df = spark.range(4).selectExpr(
        "1L AS doc_id", "'same' AS text", "map('k', 3 - id) AS `a.b`", "id AS row"
    )
    locators_df = df.select(locators.locator()).withColumn("others", lit(1))
    assert [
        tuple(row) for row in locators.lookup_by_locator(df, locators_df).collect()
    ] == [(1, "same", {"k": 0}, 3)]
