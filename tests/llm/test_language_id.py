"""Tests for language identification on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import language_id, queries
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, generate_text
from tests.support import bag

# Syllables for two synthetic test languages.
SYLLABLES = {"kl": "ka lo mi ne su ta ri po", "zh": "zhu gwö bry dje fyx ché"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 40, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(["kl"] * 190 + ["zh"] * 10)
    ]
    rows += [
        (None, generate_text(1, 9), "kl"),
        (300, None, "xx"),
        (301, "123 !", "xx"),
        (302, "without a label", None),
    ]
    return spark.createDataFrame(rows, f"{SCHEMA}, lang string").coalesce(2)


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.train(labelled, sample_size=60)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    labels_df = docs_df.selectExpr(
        "doc_id", "lang", "crc32(string(doc_id)) % 4 AS fold"
    )
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) == labels_df.count() and all(
        row.held_out == (row.fold == 2) and 0 <= row.score <= 1 for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_model_learns_rare_language_and_uses_full_text(model):
    texts = [
        generate_text(900, 8, SYLLABLES["zh"]),
        generate_text(901, 8),
        generate_text(902, 3000) + generate_text(903, 9000, SYLLABLES["zh"]),
    ]
    assert model.languages == ["kl", "zh"]
    assert model.identify(pa.array(texts))[0].to_pylist() == ["zh", "kl", "zh"]


def test_batch_scores_match_individual_scores(model):
    texts = [
        generate_text(seed, seed, SYLLABLES["zh" if seed % 2 else "kl"])
        for seed in range(1, 60)
    ]
    individual_scores = [model.identify(pa.array([text]))[1][0] for text in texts]
    assert model.identify(pa.array(texts))[1] == pytest.approx(
        individual_scores, abs=1e-5
    )


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = language_id.train(labelled.repartition(5), sample_size=60)
    assert np.array_equal(
        retrained.network.parameters.state, model.network.parameters.state
    )


def test_edge_case_rows_get_one_prediction_each(odd_documents, model):
    rows = language_id.identify(odd_documents, model).collect()
    non_blank_rows = [
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text and text.strip()
    ]
    assert bag((row.doc_id, row.text) for row in rows) == bag(EDGE_CASE_ROWS)
    assert bag(
        (row.doc_id, row.text) for row in rows if row.lang_pred != "und" or row.score
    ) == bag(non_blank_rows)
    filtered_df = language_id.filter_identified_languages(odd_documents, model)
    assert filtered_df.schema == odd_documents.schema and bag(
        filtered_df.select("doc_id", "text")
    ) == bag(non_blank_rows)


def test_filters_out_mixed_language_text(spark, model):
    rows = [
        (1, generate_text(1, 500)),
        (2, generate_text(2, 500) + generate_text(3, 300, SYLLABLES["zh"])),
    ]
    filtered_df = language_id.filter_identified_languages(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), model, min_score=0.8
    )
    assert bag(filtered_df) == bag(rows[:1])


def test_predicts_undetermined_without_usable_training_data(
    odd_documents, no_documents, labelled
):
    for unusable_df in (no_documents, labelled.filter("lang = 'xx'")):
        model = language_id.train(unusable_df)
        assert model.identify(pa.array(["some words"]))[0].to_pylist() == ["und"]
    assert language_id.identify(no_documents, model).collect() == []
    assert (
        language_id.filter_identified_languages(odd_documents, model).count()
        == len(EDGE_CASE_ROWS) - 4
    )
