"""Deterministic deduplication, independent of input order and partitioning."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.execution import fits_broadcast
from ledgerloom.operators.keys import find_duplicate_keys
from ledgerloom.operators.sieve import split_by_bloom_filter

# SQL expressions that rank duplicate records, in priority order. The row with the lowest value is kept.
Ranking = Sequence[str]


def rank_by_completeness(columns: Sequence[str]) -> list[str]:
    """Prefer the row with the fewest nulls in ``columns``."""
    return [" + ".join(f"int({column} IS NULL)" for column in columns)]


def rank_by_non_null_priority(columns: Sequence[str]) -> list[str]:
    """Prefer a row where the first of ``columns`` is non-null, then the second, and so on."""
    return [f"{column} IS NULL" for column in columns]


def rank_by_recency(timestamp_column: str) -> list[str]:
    """Prefer the latest row. Null timestamps rank last."""
    return [f"{timestamp_column} IS NULL", f"-unix_micros({timestamp_column})"]


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], ranking: Ranking = ()
) -> DataFrame:
    """Keep the top-ranked row for each key. Null is treated as a regular key value.

    Ties are broken by the remaining columns, ascending with nulls last. The ordering is total, so partial
    results can be merged without changing the outcome. That allows map-side aggregation before the
    shuffle, however many duplicates a key has, and lets streaming jobs reuse the same rule.
    """
    value_columns = [column for column in df.columns if column not in keys]
    sort_exprs = [
        f"{rank} AS _rank_{position}" for position, rank in enumerate(ranking)
    ]
    sort_exprs += [
        f"{column} IS NULL AS _no_{column}, {column}" for column in value_columns
    ]
    return (
        df.selectExpr(*keys, f"struct({', '.join(sort_exprs)}) AS _candidate")
        .groupBy(*keys)
        .agg(expr("min(_candidate) AS _best"))
        .selectExpr(
            *(column if column in keys else f"_best.{column}" for column in df.columns)
        )
    )


def deduplicate_stored_by_rank(
    df: DataFrame, keys: Sequence[str], ranking: Ranking = ()
) -> DataFrame:
    """Apply `deduplicate_by_rank` to a DataFrame that is cheap to rescan.

    For a large table, duplicate keys are found eagerly from the key columns alone. Only rows that may have a
    duplicate key are then sorted and shuffled.
    """
    if fits_broadcast(df):
        return deduplicate_by_rank(df, keys, ranking)
    candidates_df, unique_df = split_by_bloom_filter(
        df, find_duplicate_keys(df, keys), keys
    )
    return unique_df.unionByName(deduplicate_by_rank(candidates_df, keys, ranking))


def deduplicate_stream(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate a stream on ``keys`` (all columns by default), which are kept in the state store.

    Spark's streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to one task.
    To limit that skew, exact duplicates are first dropped within each Arrow batch of the task that read them.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(keys or df.columns)
    )
