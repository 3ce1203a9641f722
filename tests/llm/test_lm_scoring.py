"""Tests for word counts against brute force, and for attention model gradients, causality and held-out scores."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.execution import materialise
from ledgerloom.llm import lm_scoring, queries
from ledgerloom.llm.attention import AttentionModel, WindowPlan
from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.subwords import with_subwords
from ledgerloom.llm.tasks import with_computed_columns
from ledgerloom.llm.word_counts import WORD_STATS_SCHEMA, WordCounts
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, generate_text, split_words


def base_scorer(training_texts):
    """Build a unigram scorer that maps a text to (token count, known token count, training token count, base score)."""
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    total = counts.total()

    def score(text):
        frequencies = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        return (
            len(frequencies),
            sum(count > 0 for count in frequencies),
            total,
            pytest.approx(base_score, rel=1e-9),
        )

    return score


def random_model(vocabulary_size, **options):
    rng = np.random.default_rng(0)
    model = AttentionModel(rng.zipf(1.5, vocabulary_size), dtype=np.float64, **options)
    model.parameters.state[0] = rng.normal(0, 0.5, model.parameters.state.shape[1])
    return model


def make_documents(*rows):
    return Ragged.from_lists(rows, np.uint16).ending_with(1)


def test_sample_base_scores_match_reference_and_model_beats_unigram(
    spark, sample_dir, sample_texts, library_ids
):
    training_texts = {
        doc_id: text
        for doc_id, text in sample_texts.items()
        if crc32(str(doc_id).encode()) % 5 != 1
    }
    scorer = base_scorer(training_texts.values())
    rows = queries.attention_lm_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        assert row[1:6] == (
            row.doc_id not in training_texts,
            *scorer(sample_texts[row.doc_id]),
        )

    held_out_counts = Counter(
        token
        for row in rows
        if row.held_out
        for token in library_ids(sample_texts[row.doc_id])
    )
    total_tokens = held_out_counts.total()
    best_unigram_score = sum(
        count * math.log10(count / total_tokens) for count in held_out_counts.values()
    )
    assert 0 > sum(row.score for row in rows if row.held_out) > 0.8 * best_unigram_score


@pytest.mark.parametrize("frequent_bytes", [0, 500])
def test_non_broadcast_words_fall_back_to_join(spark, frequent_bytes, as_if_large):
    texts = [generate_text(seed, 10 * seed) for seed in range(30)]
    docs_df = spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(2)
    counts = WordCounts.of(docs_df.filter("doc_id < 20"), frequent_bytes)
    assert len(counts.frequent) <= frequent_bytes / 12
    stats_df = materialise(
        with_computed_columns(
            docs_df, col("text"), counts.tallier(), WORD_STATS_SCHEMA
        ),
        "tally",
    )
    scorer = base_scorer(texts[:20])
    for doc_id, n_tokens, n_known, score in counts.scores(stats_df, "doc_id").collect():
        assert (n_tokens, n_known, counts.tokens, score) == scorer(texts[doc_id])


@pytest.mark.parametrize("vocabulary", [2, 32, 33, 1500])
def test_next_token_probabilities_sum_to_one(vocabulary):
    continuations = make_documents(*([0, 1, 0, token] for token in range(vocabulary)))
    scores = (
        random_model(vocabulary)
        .token_log_probabilities(continuations)
        .reshape(vocabulary, 5)
    )
    assert np.exp2(scores[:, 3]).sum() == pytest.approx(1)


def test_each_token_is_scored_once_with_causal_per_document_context():
    rng = np.random.default_rng(1)
    model = random_model(100)
    token_ids = rng.integers(100, size=70).tolist()
    prefixes = make_documents(*(token_ids[:length] for length in range(71)))
    assert (
        WindowPlan(prefixes, 16, 4).batch(slice(None)).targets.tolist()
        == prefixes.values.tolist()
    )
    scores = Ragged(model.token_log_probabilities(prefixes), prefixes.offsets)
    for length in range(71):
        assert scores[length][:length] == pytest.approx(scores[70][:length])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = random_model(200, width=6, context=8)
    documents = make_documents(
        *(rng.integers(200, size=length).tolist() for length in (7, 3, 0, 6, 7))
    )
    for name, gradient, row_indices in model.gradients(
        WindowPlan(documents, 8, 0).batch(slice(None))
    ):
        weights = model.parameters[name]
        direction = rng.normal(0, 1e-6, weights.shape)
        losses = []
        for step in (1, -2, 1):
            weights += step * direction
            losses.append(-model.token_log_probabilities(documents).sum())
        analytic_delta = (
            gradient * (direction if row_indices is None else direction[row_indices])
        ).sum()
        assert analytic_delta == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-5
        ), name


def test_shard_averaged_model_learns_pattern_requiring_attention(
    spark, encoder, library_ids
):
    """Each word repeats the word two positions back, so the previous word alone is not predictive."""
    rng = np.random.default_rng(3)
    words = "red green blue pink cat dog cow hen".split()
    rows = [
        (doc_id, " ".join(rng.choice(words, 2).tolist() * 30)) for doc_id in range(3000)
    ]
    encoded_df = materialise(
        with_subwords(spark.createDataFrame(rows, SCHEMA).coalesce(2), encoder),
        "subwords",
    )
    model = lm_scoring.train(encoded_df, encoder, shard_tokens=50_000, waves=2)
    scores = model.token_log_probabilities(
        Ragged.from_lists([library_ids("cow red " * 30)], encoder.dtype)
    )
    assert scores[2:-1].mean() > -1


def test_edge_case_rows_get_one_score_each(odd_documents, encoder, library_ids):
    rows = lm_scoring.score_documents(
        odd_documents, encoder, col("doc_id").isin(4, 8)
    ).collect()
    scorer = base_scorer(
        text for doc_id, text in EDGE_CASE_ROWS if doc_id not in (4, 8)
    )
    unmatched = [(*row[:6], row.n_subwords) for row in rows]
    for doc_id, text in EDGE_CASE_ROWS:
        unmatched.remove(
            (doc_id, doc_id in (4, 8), *scorer(text), len(library_ids(text)))
        )
    assert unmatched == [] and all(-math.inf < row.score < 0 for row in rows)


def test_empty_training_set_gives_uniform_distribution(spark, no_documents, encoder):
    docs_df = spark.createDataFrame([(1, "two words")], SCHEMA).coalesce(1)
    [row] = lm_scoring.score_documents(docs_df, encoder, lit(True)).collect()
    assert row[1:6] == (True, 3, 0, 0, 0) and row.perplexity == pytest.approx(
        encoder.vocabulary_size, rel=1e-4
    )
    assert lm_scoring.score_documents(no_documents, encoder, lit(False)).collect() == []
