"""Queries that run each operator on a full table in a data directory. Each takes ``(spark, data_dir)``.

Large outputs such as token ids are reduced to digests, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ledgerloom.execution import new_scratch_path
from ledgerloom.llm import (
    byte_bpe,
    chat,
    exact_dedup,
    language_id,
    lm_scoring,
    packing,
    secret_scan,
    simhash,
    token_files,
)
from ledgerloom.llm.neighbours import VantagePointIndex
from ledgerloom.llm.subwords import SubwordEncoder, get_tokenizer_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_encoder() -> SubwordEncoder:
    """Return the encoder used to pack, score and store the corpus."""
    return SubwordEncoder(get_tokenizer_path(WORD_TOKENIZER), END_ID)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    tokenizer = byte_bpe.ByteBpe(byte_bpe.read_ranks(get_tokenizer_path(BYTE_RANKS)))
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest for the base kinds, plus the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return secret_scan.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def retrieval_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into sequences and return the sequence and offset of every document piece."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), word_encoder())
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language_id.train(documents.filter("NOT held_out"))
    return language_id.identify(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id in its group of near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def attention_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word-count baseline and an attention model, both trained on 80% of the documents."""
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), word_encoder(), held_out=in_fold(1, 5)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group."""
    groups = exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations that are not a prefix of another for training, serialising ``trained_spans`` as a string."""
    spans = transform(
        "trained_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    chats = chat.format_conversations(read_table(spark, data_dir, "conversations"))
    return chats.withColumn("trained_spans", array_join(spans, ","))


def bit_packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to bit-packed files, then read them back and summarise each document."""
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), word_encoder(), output_dir
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VantagePointIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )
