"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the retained documents with the input schema
unchanged, so a stage can be run on its own, skipped or repeated.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from ledgerloom.execution import releasing_scratch, new_scratch_path
from ledgerloom.llm import exact_dedup, language_id, packing, secret_scan, simhash
from ledgerloom.llm.queries import in_fold, read_table, word_encoder
from ledgerloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop texts with no letters or no matching language."""
    return language_id.filter_identified_languages(
        docs, language_id.train(docs.filter(~in_fold(2, 4)))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of the texts that differ only in their white space, keep the one with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of documents with linked fingerprints, keep the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact detected secrets, leaving the rest of each document intact."""
    return secret_scan.redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise documents, pack related ones into sequences and return the chunks with their token ids."""
    return packing.pack(docs, word_encoder()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table in ``data_dir``. Each reads the previous stage's Parquet output."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with releasing_scratch(spark):
            stage(spark, docs, data_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline and write one row per padded sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the id that fills the last sequence of a shard",
    )
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session(), args.data_dir), args.pad_id
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
