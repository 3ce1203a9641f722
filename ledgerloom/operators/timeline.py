"""Skew-resistant temporal operators: SCD Type 2 history and as-of joins.

A window partitioned by key alone would send a hot key to a single task. Instead, rows are range-partitioned by
(key, time) into evenly sized slices, and windows run per key within each slice. State that a key needs
from other slices is computed from one summary row per key and slice. Only one key can span each boundary,
so there are at most two boundary state rows per slice, and they are safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ledgerloom.execution import materialise

_SLICE = "_slice"


def _assign_slices(df: DataFrame, range_columns: Sequence[str]) -> DataFrame:
    """Tag rows with their range partition id and materialise them, as boundaries can change between evaluations."""
    return materialise(
        df.repartitionByRange(*range_columns).withColumn(_SLICE, spark_partition_id()),
        "slices",
    )


def _join_boundary_state(
    df: DataFrame, boundary_state: DataFrame, key: str
) -> DataFrame:
    return df.join(broadcast(boundary_state), [key, _SLICE], "left")


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with version numbers and validity intervals.

    ``snapshots`` has one row per non-null ``key`` and ``valid_from``, with null timestamps sorted first. A
    snapshot equal to its predecessor in all ``tracked_columns`` creates no new version. ``valid_to`` is the
    exclusive end of a version and is null for the current one.
    """
    packed_df = snapshots.select(
        key, "valid_from", struct(*tracked_columns).alias("_state")
    )
    changes = _drop_unchanged(_assign_slices(packed_df, [key, "valid_from"]), key)

    cross_slice_window = Window.partitionBy(key).orderBy(_SLICE)
    boundary_state = (
        changes.groupBy(key, _SLICE)
        .agg(count("*").alias("_changes"), F.min("valid_from").alias("_start"))
        .select(
            key,
            _SLICE,
            F.sum("_changes")
            .over(cross_slice_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_earlier"),
            lead("_start").over(cross_slice_window).alias("_next_start"),
        )
        .filter("_earlier IS NOT NULL OR _next_start IS NOT NULL")
    )
    slice_window = Window.partitionBy(key, _SLICE).orderBy("valid_from")
    return (
        _join_boundary_state(changes, boundary_state, key)
        .select(
            key,
            (row_number().over(slice_window) + coalesce("_earlier", lit(0)))
            .cast("int")
            .alias("version"),
            "_state.*",
            "valid_from",
            coalesce(lead("valid_from").over(slice_window), "_next_start").alias(
                "valid_to"
            ),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def _drop_unchanged(snapshots: DataFrame, key: str) -> DataFrame:
    cross_slice_window = Window.partitionBy(key).orderBy(_SLICE)
    boundary_state = (
        snapshots.groupBy(key, _SLICE)
        .agg(max_by("_state", struct("valid_from")).alias("_last"))
        .select(key, _SLICE, lag("_last").over(cross_slice_window).alias("_inherited"))
        .filter("_inherited IS NOT NULL")
    )
    slice_window = Window.partitionBy(key, _SLICE).orderBy("valid_from")
    return (
        _join_boundary_state(snapshots, boundary_state, key)
        .withColumn(
            "_previous", coalesce(lag("_state").over(slice_window), "_inherited")
        )
        .filter("NOT _state <=> _previous")
        .select(*snapshots.columns)
    )


def as_of_join(
    events: DataFrame, history: DataFrame, key: str, time_col: str, *, row_id: str
) -> DataFrame:
    """Join each event to the ``history`` row that is effective for its ``key`` as of ``time_col``.

    ``history`` has one row per key and ``valid_from``. A row is effective from ``valid_from`` (unbounded if
    null) until the next row starts. Events with no key, timestamp or effective row get nulls. The inputs
    are unioned and sorted, so the cost scales with the sum of their sizes rather than the product. ``row_id``
    lets events with the same key and timestamp be spread across slices.
    """
    attribute_columns = [
        column for column in history.columns if column not in (key, "valid_from")
    ]
    versions = history.filter(col(key).isNotNull()).select(
        key,
        col("valid_from").alias(time_col),
        struct("valid_from", *attribute_columns).alias("_version"),
    )
    combined_df = events.unionByName(versions, allowMissingColumns=True)
    timeline = _assign_slices(
        combined_df.withColumn("_is_event", isnull("_version")),
        [key, time_col, "_is_event", row_id],
    )

    preceding_slices_window = (
        Window.partitionBy(key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_keys = timeline.groupBy(_SLICE).agg(F.min(key).alias(key))
    boundary_state = (
        timeline.filter("NOT _is_event")
        .unionByName(first_keys, allowMissingColumns=True)
        .groupBy(key, _SLICE)
        .agg(F.max("_version").alias("_last"))
        .select(
            key,
            _SLICE,
            last("_last", ignorenulls=True)
            .over(preceding_slices_window)
            .alias("_inherited"),
        )
        .filter("_inherited IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(key, _SLICE)
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_version = coalesce(
        last("_version", ignorenulls=True).over(running_window), "_inherited"
    )
    return (
        _join_boundary_state(timeline, boundary_state, key)
        .withColumn("_in_force", when(col(time_col).isNotNull(), effective_version))
        .filter("_is_event")
        .select(*events.columns, "_in_force.*")
    )
