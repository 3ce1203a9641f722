"""Key uniqueness metrics and validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count_distinct, expr
from pyspark.sql.types import StringType

from ledgerloom.sources.key_ranges import KeyRanges
from ledgerloom.sources.tables import Table


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicate keys."""


def count_distinct_keys(df: DataFrame, key: str) -> Column:
    """Return the exact number of distinct non-null values of ``key`` as a scalar subquery.

    Strings that differ only in a trailing digit are shuffled as a single row, with one bit per value in a bitmap.
    """
    if df.schema[key].dataType != StringType():
        return df.agg(count_distinct(key)).scalar()
    digit_expr = f"IF(right({key}, 1) BETWEEN '0' AND '9', ascii(right({key}, 1)) - ascii('0'), NULL) AS digit"
    return (
        df.dropna(subset=key)
        .selectExpr(f"{key} AS id", digit_expr)
        .groupBy(expr("IF(digit IS NULL, id, left(id, length(id) - 1))"))
        .agg(expr("bit_or(shiftleft(1, nvl(digit, 10))) AS endings"))
        .selectExpr("nvl(sum(bit_count(endings)), 0)")
        .scalar()
    )


def key_counts(df: DataFrame, key: str, *extra_aggs: str) -> DataFrame:
    """Return one row with ``total_rows``, ``unique_keys`` (distinct non-null), ``null_keys`` and any ``extra_aggs``."""
    counts = df.selectExpr(
        "count(*) AS total_rows", f"count_if({key} IS NULL) AS null_keys", *extra_aggs
    )
    return counts.select(
        "total_rows",
        count_distinct_keys(df, key).alias("unique_keys"),
        *counts.columns[1:],
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every key that has more than one row, with its ``record_count``."""
    return (
        df.groupBy(*keys)
        .agg(expr("count(*) AS record_count"))
        .filter("record_count > 1")
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` if its keys are unique; otherwise raise `DuplicateKeyError` with an example."""
    duplicates = find_duplicate_keys(df, keys).take(1)
    if duplicates:
        raise DuplicateKeyError(
            f"Expected one row per key but found {duplicates[0].asDict()}"
        )
    return df


def replace_if_unique(
    table: Table, df: DataFrame, key: str, ranges: KeyRanges | None = None
) -> Row:
    """Overwrite ``table`` with ``df`` and return the `key_counts` of the written data.

    Uses write-audit-publish: the files are validated before readers can see them. If there are duplicate keys,
    the table is left unchanged and `DuplicateKeyError` is raised.
    """
    with table.replacing(df, ranges) as staged_df:
        [counts] = key_counts(staged_df, key).collect()
        if counts.total_rows != counts.unique_keys + min(counts.null_keys, 1):
            raise DuplicateKeyError(f"{table.path} would repeat a {key}")
    return counts
