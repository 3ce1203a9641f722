"""Fixtures for the training-data operators."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.subwords import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA

CLASHING_NAMES = (
    "n_tokens token_ids decoded secrets subwords start shard score lang_pred fingerprint component_id digest "
    "keep_id kept held_out word count _salt"
).split()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """`EDGE_CASE_ROWS` in several partitions, with extra columns whose names collide with operator-generated ones."""
    df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).repartition(3)
    return df.withColumns({name: lit("clash") for name in CLASHING_NAMES})


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame(
        [], f"{SCHEMA}, lang string, source string, n_chars long"
    ).limit(0)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """A mapping from document ID to text for the sample documents."""
    return dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def encoder():
    return queries.word_encoder()


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that returns the ``tokenizers`` library's token IDs followed by the end token ID."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]
