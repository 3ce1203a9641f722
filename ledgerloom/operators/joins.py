"""Skew-aware joins for data in which one join key, or null, accounts for a large share of the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.execution import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    materialise,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.merge import null_safe_join

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 256
# Salts hash to arbitrary partitions, so an even distribution needs many small salt buckets.
SALTS_PER_PARTITION = 32
MAX_SALTS_PER_KEY = 100_000
# On-disk size of the build side per hash join task. It is about ten times larger in memory and cannot spill.
HASHED_BYTES = 8 << 20
# Labels with a lower average frequency are not worth dictionary-encoding for a shuffle.
MIN_LABEL_USES = 100
_CODE = "_code"
_KEYS = "_keys"
_SALT = "_salt"
_USE_COUNT = "_uses"


@dataclass(frozen=True)
class SaltingPlan:
    """The number of ``salts`` to use for each hot value of the join ``key``.

    The large side of the join is salted and the other side replicated. The choice of hot values
    affects only partitioning, never the result of the join.
    """

    key: str
    salts: Mapping[str | int, int]

    @property
    def join_keys(self) -> list[str]:
        return [self.key, _SALT]

    def scatter(self, rows: DataFrame, row_id: Column | str) -> DataFrame:
        """Assign each row one of its key's salts, derived from ``row_id`` so that task retries are deterministic.

        Null keys never match, so their rows can take any salt value.
        """
        row_hash = xxhash64(row_id)
        return rows.withColumn(
            _SALT,
            when(isnull(self.key), row_hash).otherwise(pmod(row_hash, self._count())),
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return rows.withColumn(_SALT, explode(sequence(lit(0), self._count() - 1)))

    def _count(self) -> Column:
        key = col(self.key)
        salt_counts = create_map(
            *(lit(item) for entry in self.salts.items() for item in entry)
        )
        num_salts = (
            when(key.isin(*self.salts), salt_counts[key]).otherwise(1)
            if self.salts
            else lit(1)
        )
        return num_salts.cast("long")


def plan_salting(
    rows: DataFrame, keys: Sequence[str], row_id: Column | str
) -> list[SaltingPlan]:
    """For each of ``keys``, plan salts for the values that would fill over half of an average shuffle partition.

    Frequencies are estimated, in one pass for all keys, from the rows whose ``row_id`` hashes into a narrow
    range. Unlike a random sample, that filter is pushed down below an upstream deduplication on the same id.
    Any value outside the top `MAX_HOT_KEYS` is infrequent enough for adaptive query execution to split.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_counts = (
        rows.filter(F.hash(row_id).between(0, int(SAMPLE_FRACTION * 2**32)))
        .unpivot([], list(keys), "key", "value")
        .groupingSets([["key", "value"], ["key"]], "key", "value")
        .count()
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    sample_size = max((count for *_, count in top_counts), default=0)
    salts = {key: {} for key in keys}
    for key, value, count in top_counts:
        partitions_filled = num_partitions * count / sample_size
        if value is not None and partitions_filled > 0.5:
            salts[key][value] = min(
                round(partitions_filled * SALTS_PER_PARTITION), MAX_SALTS_PER_KEY
            )
    return [SaltingPlan(key, salts[key]) for key in keys]


def skew_aware_join(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "left",
    *,
    row_id: Column | str,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to lookup tables, using broadcast joins for small tables and salted joins for the rest.

    Shuffle joins run first, so that columns added by the broadcast joins are not shuffled.

    Args:
        lookups: mapping from each join key to its lookup table.
        how: left, inner, left_semi or left_anti.
        row_id: column or expression that distinguishes ``rows`` with the same key.
        measured_on: a cheaper table with the same key distribution, used to detect hot keys.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would keep the replicated rows of a lookup table"
        )
    broadcast_keys = [key for key, lookup in lookups.items() if fits_broadcast(lookup)]
    shuffle_keys = [key for key in lookups if key not in broadcast_keys]
    if shuffle_keys:
        for plan in plan_salting(
            rows if measured_on is None else measured_on, shuffle_keys, row_id
        ):
            replicated = plan.replicate(lookups[plan.key])
            rows = (
                plan.scatter(rows, row_id)
                .join(replicated, plan.join_keys, how)
                .drop(_SALT)
            )
    for key in broadcast_keys:
        rows = rows.join(broadcast(lookups[key]), key, how)
    return rows


def meets_avg_key_frequency(
    rows: DataFrame, keys: Sequence[str], min_frequency: int = 2
) -> bool:
    """Estimate whether combinations of ``keys`` occur at least ``min_frequency`` times on average in ``rows``."""
    return rows.agg(
        min_frequency * approx_count_distinct(xxhash64(*keys)) <= F.count("*")
    ).first()[0]


def join_lookup_groups(
    rows: DataFrame,
    *groups: Mapping[str, DataFrame],
    row_id: Column | str,
    keys_from: DataFrame,
    counted: DataFrame | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Run a left `skew_aware_join` against ``groups`` of lookup tables whose keys frequently occur together.

    Each row is shuffled at most once per group. A group's tables are joined to its distinct key combinations. The most
    frequent combinations, including any hot ones, are broadcast up to the session's threshold; only the remaining rows
    are shuffled. This split applies when `meets_avg_key_frequency` holds and a table is too large to broadcast, and it
    doubles the scans of ``rows`` for each such group. The combinations are read from ``keys_from``, a materialised
    table with the keys of ``rows``.

    Args:
        counted: all key combinations of one group, if already materialised: its keys, then an approximate count.
        labels: string columns of ``rows``, dictionary-encoded as one integer for these shuffles if low in cardinality.
    """
    broadcast_threshold = broadcast_limit(rows.sparkSession)
    splits = []
    unsplit_lookups = {}
    for lookups in groups:
        keys = list(lookups)
        can_split = broadcast_threshold > 0 and not all(
            map(fits_broadcast, lookups.values())
        )
        if can_split and counted is not None and counted.columns[:-1] == keys:
            splits.append(
                _SplitLookup.of(
                    lookups, counted.toDF(*keys, _USE_COUNT), broadcast_threshold
                )
            )
        elif can_split and meets_avg_key_frequency(keys_from, keys):
            key_counts = materialise(
                keys_from.groupBy(keys).agg(F.count("*").alias(_USE_COUNT)),
                "combinations",
            )
            splits.append(_SplitLookup.of(lookups, key_counts, broadcast_threshold))
        else:
            unsplit_lookups.update(lookups)
    codebook = (
        _build_codebook(rows, labels)
        if labels and not all(split.quiet.isEmpty() for split in splits)
        else None
    )
    parts = (
        _join_subset(rows, splits, hot_mask, codebook)
        for hot_mask in product((True, False), repeat=len(splits))
    )
    return skew_aware_join(
        union_all(parts), unsplit_lookups, row_id=row_id, measured_on=keys_from
    )


@dataclass(frozen=True)
class _SplitLookup:
    """Lookup rows for each combination of ``keys`` in use, split into hot (``busy``, broadcast) and cold (``quiet``)."""

    keys: list[str]
    busy: DataFrame
    quiet: DataFrame
    partitions: int

    @classmethod
    def of(
        cls,
        lookups: Mapping[str, DataFrame],
        key_counts: DataFrame,
        broadcast_threshold: int,
    ) -> "_SplitLookup":
        keys = list(lookups)
        lookup = materialise(
            skew_aware_join(key_counts, lookups, row_id=struct(keys)), "details"
        )
        size = max(estimated_bytes(lookup), 1)
        is_hot = col(_USE_COUNT) > _hot_key_threshold(
            lookup, broadcast_threshold / size
        )
        hot_df = lookup.filter(is_hot).drop(_USE_COUNT)
        cold_df = lookup.filter(~is_hot).drop(_USE_COUNT)
        partitions = max(
            int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            size // HASHED_BYTES + 1,
        )
        return cls(keys, broadcast(hot_df), cold_df, partitions)

    def join_quiet(self, rows: DataFrame) -> DataFrame:
        """Join the cold keys with a shuffle hash join, to avoid sorting and spilling the much larger ``rows``.

        The keys are compared as a single struct, which makes the comparison null-safe.
        """
        join_key = struct(self.keys)
        lookup = (
            self.quiet.withColumn(_KEYS, join_key)
            .drop(*self.keys)
            .repartition(self.partitions, _KEYS)
        )
        rows = rows.repartition(self.partitions, join_key)
        return rows.join(
            lookup.hint("shuffle_hash"), join_key == col(_KEYS), "left"
        ).drop(_KEYS)


def _build_codebook(rows: DataFrame, labels: Sequence[str]) -> DataFrame | None:
    """Assign a unique code to each combination of ``labels`` in ``rows``, or return None if there are too many."""
    if not meets_avg_key_frequency(rows, labels, MIN_LABEL_USES):
        return None
    codebook = materialise(
        rows.select(*labels)
        .distinct()
        .withColumn(_CODE, monotonically_increasing_id()),
        "labels",
    )
    return broadcast(codebook) if fits_broadcast(codebook) else None


def _join_cold_keys(
    rows: DataFrame, lookups: Sequence[_SplitLookup], codebook: DataFrame | None
) -> DataFrame:
    """Join the cold side of each lookup. Given a ``codebook``, encode its labels first and decode them afterwards."""
    if codebook is not None:
        labels = codebook.drop(_CODE).columns
        rows = null_safe_join(rows, codebook, labels, "left").drop(*labels)
    for lookup in lookups:
        rows = lookup.join_quiet(rows)
    return rows if codebook is None else rows.join(codebook, _CODE, "left").drop(_CODE)


def _join_subset(
    rows: DataFrame,
    lookups: Sequence[_SplitLookup],
    hot_mask: Sequence[bool],
    codebook: DataFrame | None,
) -> DataFrame:
    """Join the ``rows`` whose keys are hot in exactly the ``lookups`` selected by ``hot_mask``.

    Rows are filtered before any shuffle, and the broadcast columns are added only after the last shuffle.
    """
    hot_lookups = [lookup for lookup, is_hot in zip(lookups, hot_mask) if is_hot]
    cold_lookups = [lookup for lookup, is_hot in zip(lookups, hot_mask) if not is_hot]
    if cold_lookups:
        for lookup in cold_lookups:
            rows = null_safe_join(rows, lookup.busy, lookup.keys, "left_anti")
        for lookup in hot_lookups:
            rows = null_safe_join(rows, lookup.busy, lookup.keys, "left_semi")
        rows = _join_cold_keys(rows, cold_lookups, codebook)
    for lookup in hot_lookups:
        rows = null_safe_join(rows, lookup.busy, lookup.keys, "inner")
    return rows


def _hot_key_threshold(key_counts: DataFrame, share: float) -> int:
    """Return the highest frequency among the keys outside the most frequent ``share`` of ``key_counts``."""
    histogram = sorted(key_counts.groupBy(_USE_COUNT).count().collect(), reverse=True)
    remaining_capacity = max(share * sum(count for _, count in histogram), MAX_HOT_KEYS)
    for frequency, count in histogram:
        remaining_capacity -= count
        if remaining_capacity < 0:
            return frequency
    return 0


def prune_lookup(lookup: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large ``lookup`` table to the keys in ``rows`` during its scan, using a broadcast semi join.

    If there are too many keys to broadcast, return the table unchanged and leave filtering to the downstream join.
    """
    distinct_keys = rows.select(key).distinct()
    return (
        lookup.join(broadcast(distinct_keys), key, "left_semi")
        if fits_broadcast(distinct_keys)
        else lookup
    )
