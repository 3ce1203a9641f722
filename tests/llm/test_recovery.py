"""Tests that operators which keep state or write files within tasks give the same result after task retries."""

import numpy as np
import pytest
from pyspark import TaskContext

from ledgerloom.execution import materialise
from ledgerloom.llm import lm_scoring, packing, tasks, token_files
from ledgerloom.llm.subwords import with_subwords
from tests.llm.corpus import SCHEMA, unpack_token_ids, generate_text
from tests.support import bag

TEXTS = [generate_text(seed, 20 * seed) for seed in range(20)]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA).coalesce(2)


@pytest.fixture
def lose_first_attempts(monkeypatch, tmp_path_factory):
    """Once called, each task's first attempt fails on its first output and leaves a marker in the returned directory."""
    original_batch_maker = tasks._batch_maker
    failures_dir = tmp_path_factory.mktemp("losses")

    def failing_batch_maker(schema):
        make_batch = original_batch_maker(schema)

        def fail_first_attempt(columns):
            context = TaskContext.get()
            if context.attemptNumber() == 0:
                (failures_dir / str(context.taskAttemptId())).touch()
                raise OSError("This attempt is lost on purpose")
            return make_batch(columns)

        return fail_first_attempt

    def inject_failures():
        monkeypatch.setattr(tasks, "_batch_maker", failing_batch_maker)
        return failures_dir

    return inject_failures


def test_ignores_files_from_failed_attempts(
    spark, documents, encoder, library_ids, lose_first_attempts, tmp_path
):
    lose_first_attempts()
    token_files.write_token_files(documents, encoder, str(tmp_path))
    assert (
        len(list((tmp_path / "shards").iterdir()))
        == 2 * token_files.read_manifest(spark, str(tmp_path)).count()
    )
    rows = sorted(
        token_files.read_token_files(spark, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    assert [unpack_token_ids(row.token_ids) for row in rows] == [
        library_ids(text) for text in TEXTS
    ]


def test_retried_tasks_pack_identical_sequences(
    documents, encoder, lose_first_attempts
):
    baseline = bag(packing.pack(documents, encoder, window=256, shard_tokens=4000))
    failures_dir = lose_first_attempts()
    assert (
        bag(packing.pack(documents, encoder, window=256, shard_tokens=4000)) == baseline
    )
    assert any(failures_dir.iterdir())


def test_retried_shard_contributes_to_training_once(
    documents, encoder, lose_first_attempts
):
    encoded_df = materialise(with_subwords(documents, encoder), "subwords")
    baseline = lm_scoring.train(encoded_df, encoder, shard_tokens=4000, waves=1)
    failures_dir = lose_first_attempts()
    model = lm_scoring.train(encoded_df, encoder, shard_tokens=4000, waves=1)
    np.testing.assert_allclose(
        model.parameters.state, baseline.parameters.state, atol=1e-5
    )
    assert any(failures_dir.iterdir())
