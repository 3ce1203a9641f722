"""Merge changed rows into a stored table that has one row per key.

The table is range-partitioned on its first key column, and only the partitions covering the incoming keys are read
and rewritten. Null is treated as an ordinary key value, as it is in the silver layer. Every merge is
idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.execution import (
    cached,
    estimated_bytes,
    fits_broadcast,
    releasing_scratch,
)
from ledgerloom.operators.dedup import Ranking, deduplicate_by_rank
from ledgerloom.operators.keys import require_unique
from ledgerloom.operators.sieve import prefilter_by_key, split_by_bloom_filter
from ledgerloom.sources.key_ranges import MIN_RANGES, KeyRanges
from ledgerloom.sources.tables import Table

# Growth of the last partition, as a fraction of the table size, above which a merge repartitions the whole table.
REPARTITION_GROWTH_THRESHOLD = 0.25


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left_df`` only."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the target rows that match a key in ``source_df`` with ``resolve(matched_df)``.

    Matched keys that ``resolve`` omits are deleted. The table is created if it does not exist.
    ``source_df`` is read several times, so it should be materialised or cached.
    """
    partition_key = keys[0]
    if not table.exists():
        table.replace(
            resolve(source_df.limit(0)), KeyRanges.measure(source_df, partition_key)
        )
        return

    def apply_changes(target_df: DataFrame) -> DataFrame:
        candidates_df, unaffected_df = (
            (target_df, target_df.limit(0))
            if fits_broadcast(target_df)
            else split_by_bloom_filter(target_df, source_df, keys)
        )
        matched_df, unmatched_df = (
            null_safe_join(candidates_df, source_df, keys, how)
            for how in ("left_semi", "left_anti")
        )
        return (
            unaffected_df.unionByName(unmatched_df)
            .unionByName(resolve(matched_df))
            .to(target_df.schema)
        )

    ranges = table.ranges()
    with releasing_scratch(table.spark):
        if (
            ranges
            and ranges.key == partition_key
            and not _needs_repartition(table, ranges)
        ):
            if affected_ranges := ranges.holding(source_df):
                table.replace_ranges(
                    affected_ranges, apply_changes(table.read(affected_ranges))
                )
        else:
            full_df = table.read()
            new_ranges = KeyRanges.measure(
                full_df.select(partition_key).union(source_df.select(partition_key)),
                partition_key,
            )
            table.replace(apply_changes(full_df), new_ranges.for_rewriting(full_df))


def _needs_repartition(table: Table, ranges: KeyRanges) -> bool:
    """Check for too few partitions or skew. Partitions start out equal in size, but new ids accumulate in the last."""
    num_ranges = len(ranges.bounds) + 1
    first_bytes, last_bytes = (
        estimated_bytes(table.read([index])) for index in (0, num_ranges - 1)
    )
    return (
        2 * num_ranges < MIN_RANGES
        or last_bytes - first_bytes
        > REPARTITION_GROWTH_THRESHOLD * num_ranges * first_bytes
    )


def look_up(table: Table, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` is in ``keys_df``, pruning partitions where possible."""
    ranges = table.ranges()
    stored_df = table.read(
        ranges.holding(keys_df) if ranges and ranges.key == key else None
    )
    return null_safe_join(
        prefilter_by_key(stored_df, keys_df, key),
        keys_df.select(key).distinct(),
        [key],
        "left_semi",
    )


def upsert(table: Table, source_df: DataFrame, keys: Sequence[str]) -> None:
    """Update matching rows with the values in ``source_df``, including nulls, and insert unmatched rows.

    Columns missing from ``source_df`` keep their stored value.

    Raises:
        DuplicateKeyError: ``source_df`` has several rows for a key, so the result would be nondeterministic.
            The table is left unchanged.
    """
    require_unique(source_df, keys)

    def add_target_columns(matched_df: DataFrame) -> DataFrame:
        target_only_columns = [
            column for column in matched_df.columns if column not in source_df.columns
        ]
        return (
            null_safe_join(
                source_df, matched_df.select(*keys, *target_only_columns), keys, "left"
            )
            if target_only_columns
            else source_df
        )

    merge_into(table, source_df, keys, add_target_columns)


def upsert_by_rank(
    table: Table, source_df: DataFrame, keys: Sequence[str], ranking: Ranking
) -> None:
    """For each source key, upsert the top-ranked row among its source rows and the existing target row."""
    with cached(deduplicate_by_rank(source_df, keys, ranking)) as deduplicated_df:
        merge_into(
            table,
            deduplicated_df,
            keys,
            lambda matched_df: deduplicate_by_rank(
                matched_df.unionByName(deduplicated_df), keys, ranking
            ),
        )
