"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from ledgerloom.llm.byte_cnn import ByteCnn
from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.tasks import text_or_empty, temp_column_name, with_computed_columns

UNDETERMINED = "und"
SAMPLE_SIZE = 20_000
EXCERPT_CHARACTERS = 400
MIN_SCORE = 0.4
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` and its class labels, ``languages``."""

    languages: list[str]
    network: ByteCnn

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language and its probability for each text."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probabilities = self.network.predict(
                Ragged.from_arrow(texts.filter(has_letter))
            )
            class_ids[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return pa.array([*self.languages, UNDETERMINED]).take(class_ids), scores.clip(
            max=1
        )


def train(
    documents: DataFrame, sample_size: int = SAMPLE_SIZE, steps_per_language: int = 120
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``sample_size`` documents, sampled evenly across languages.

    Each sampled row contributes one excerpt of `EXCERPT_CHARACTERS`. Rows and excerpts are sampled by a hash of
    ``doc_id`` and ``text``, so the model does not depend on partitioning. Rows with no label or no letters are
    skipped, and excerpts are deduplicated. If no training data remains, the model has no languages.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        "lang", "text", xxhash64("doc_id", "text").alias("draw")
    )
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel([], ByteCnn(0))
    language_row_count = create_map(
        *(lit(item) for entry in counts.items() for item in entry)
    )[col("lang")]
    offset = pmod(
        xxhash64("draw"), greatest(length("text") - EXCERPT_CHARACTERS, lit(0)) + 1
    ).cast("int")
    sample = (
        labelled.filter(pmod("draw", language_row_count) < sample_size / len(counts))
        .select(
            "lang", substring("text", offset + 1, EXCERPT_CHARACTERS).alias("excerpt")
        )
        .filter(col("excerpt").rlike(_LETTER))
        .distinct()
        .orderBy(xxhash64("lang", "excerpt"))
        .limit(sample_size)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteCnn(len(languages))
    network.fit(
        Ragged.from_arrow(sample["excerpt"].combine_chunks()),
        labels,
        steps_per_language * len(languages),
    )
    return LanguageModel(languages.tolist(), network)


def identify(
    documents: DataFrame,
    model: LanguageModel,
    language_column: str = "lang_pred",
    score_column: str = "score",
) -> DataFrame:
    """Add the predicted language and a confidence score from 0 to 1, based only on each row's full ``text``.

    Texts that are null or contain no letters get `UNDETERMINED` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Returns one row per input row, including duplicates. Other columns
    pass through unchanged, including nulls, unless an output column overwrites them.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = f"{language_column} string, {score_column} double"
    return with_computed_columns(
        documents,
        text_or_empty(),
        lambda texts: broadcast_model.value.identify(texts),
        schema,
    )


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, for which `identify` detects a language with a score of at least ``min_score``.

    The default threshold keeps texts split evenly between two languages. A model with no languages cannot score
    texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(text_or_empty().rlike(_LETTER))
    lang_col = temp_column_name()
    score_col = temp_column_name()
    predictions = identify(documents, model, lang_col, score_col)
    return predictions.filter(
        (col(lang_col) != UNDETERMINED) & (col(score_col) >= min_score)
    ).drop(lang_col, score_col)
