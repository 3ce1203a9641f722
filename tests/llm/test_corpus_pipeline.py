"""Tests for the corpus pipeline, with known cases for each stage. All texts and credentials are synthetic."""

from collections import defaultdict

import pytest

import corpus_pipeline
from ledgerloom.execution import materialise
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, unpack_token_ids, generate_text
from tests.support import bag

DOCUMENT_SCHEMA = f"{SCHEMA}, lang string, source string, n_chars long"


def test_each_stage_removes_only_expected_content(spark, library_ids):
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(20)}
    texts |= {
        20: "12345 !!!",
        21: None,
        22: texts[3].replace(" ", "\t ", 5),
        23: texts[4].upper(),
    }
    texts |= {
        24: generate_text(24, 5000),
        25: generate_text(24, 5000) + " one more",
        26: f'{generate_text(26, 50)} db_pwd = "p@ss!w0rd"',
    }
    rows = [
        (doc_id, text, "kl", "test", text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)

    expected = dict(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {22}, {23, 25}, set()]
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialise(stage(spark, docs_df, ""), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        if name == "secret_scan":
            expected[26] = expected[26].replace("p@ss!w0rd", "[REDACTED]")
        assert docs_df.dtypes == input_dtypes
        assert bag(docs_df) == bag(
            (doc_id, text, "kl", "test", len(text)) for doc_id, text in expected.items()
        )

    packed_ids = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.pack_sequences(spark, docs_df, "").collect(),
        key=lambda piece: piece.start,
    ):
        packed_ids[piece.doc_id] += unpack_token_ids(piece.token_ids)
    assert packed_ids == {
        doc_id: library_ids(text) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    labelled_rows = [
        (*row, "kl" if i % 2 else None, None, None, "clash")
        for i, row in enumerate(rows)
    ]
    docs_df = spark.createDataFrame(labelled_rows, f"{DOCUMENT_SCHEMA}, locator string")
    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    first_pieces_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").select("doc_id")
    )
    assert bag(first_pieces_df) == bag(
        (doc_id,) for doc_id, text in set(rows) if text and text.strip()
    )
