"""Chat formatting with deduplication of cumulative conversation snapshots.

A service that logs the full conversation on every request stores each dialogue many times, one turn longer each
time. Training on such a log over-represents early turns. To avoid this, every conversation prefix is hashed, and
an anti-join drops conversations that are a proper prefix of another. Only the remaining ones are rendered.

Conversations are split into parts of `TURNS_PER_PART` turn numbers, so no task has to hold all of a very long one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from ledgerloom.execution import materialise

TURNS_PER_PART = 10_000
UNKNOWN_ROLE = "unknown"
_PART_KEYS = ["conv_id", "part"]
_SORT_KEYS = ["turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening``, role, ``after_role``, text, ``closing``, ``separator``."""

    # Defaults follow the ChatML format.
    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Conversations are compared by their sequences of roles and texts, regardless of turn numbering. Among duplicates,
    the smallest ``conv_id`` is kept and ``copies`` holds the total count. The output has one row per ``part``
    (usually just part 0) with ``n_turns``, the ``rendered`` text, and ``trained_spans``: the end-exclusive code point
    offsets of the assistant's messages in that text, including their closing markers.

    Null text is treated as empty and a null role as `UNKNOWN_ROLE`. Duplicate rows count once. Distinct messages that
    share a turn number are all kept, ordered by digest, and those with a null turn sort first in part 0. Rows with a
    null ``conv_id`` are dropped. Other columns are ignored, and empty input produces no rows.
    """
    messages_df = _prepare_messages(turns_df, turns_per_part)
    prefixes_df = materialise(_compute_prefix_hashes(messages_df), "turn-prefixes")
    maximal_df = (
        prefixes_df.select(_PART_KEYS)
        .distinct()
        .join(_find_maximal_conversations(prefixes_df), "conv_id")
    )
    return _render(messages_df.join(maximal_df, _PART_KEYS), template)


def _prepare_messages(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    messages_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        expr(f"coalesce(turn div {turns_per_part}, 0)").alias("part"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return messages_df.withColumn(
        "digest", unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    )


def _compute_prefix_hashes(messages_df: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and its exclusive (``before``) and inclusive (``through``) prefix hashes.

    The rolling hash consists of two running sums of 64-bit hashes of position and digest, so no text is shuffled.
    """
    digests_df = materialise(
        messages_df.select(*_PART_KEYS, *_SORT_KEYS).distinct(), "turn-digests"
    )
    numbered_df = _with_running_sums(
        digests_df.withColumn("one", lit(1)), "one"
    ).withColumnRenamed("one_sum", "position")
    hashes = {
        name: xxhash64(lit(name), "position", "digest").cast("decimal(20, 0)")
        for name in ("low", "high")
    }
    return _with_running_sums(numbered_df.withColumns(hashes), *hashes).select(
        *_PART_KEYS,
        "position",
        concat_ws(":", *(col(f"{name}_sum") - col(name) for name in hashes)).alias(
            "before"
        ),
        concat_ws(":", *(f"{name}_sum" for name in hashes)).alias("through"),
    )


def _with_running_sums(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Add ``<name>_sum``, a running sum per conversation: a window sum within the part plus preceding parts' totals."""
    running_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy(_SORT_KEYS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_parts_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_offsets_df = messages_df.groupBy(_PART_KEYS).agg(
        *(
            coalesce(F.sum(F.sum(name)).over(prior_parts_window), lit(0)).alias(
                f"{name}_sum"
            )
            for name in columns
        )
    )
    running_sums = {
        f"{name}_sum": col(f"{name}_sum") + F.sum(name).over(running_window)
        for name in columns
    }
    return messages_df.join(part_offsets_df, _PART_KEYS).withColumns(running_sums)


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    full_hashes_df = prefixes_df.groupBy("conv_id").agg(
        max_by("through", "position").alias("hash")
    )
    deduped_df = full_hashes_df.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes_df = prefixes_df.select(col("before").alias("hash")).distinct()
    return deduped_df.join(proper_prefixes_df, "hash", "left_anti").drop("hash")


def _render(messages_df: DataFrame, template: ChatTemplate) -> DataFrame:
    body = concat("text", lit(template.closing))
    rendered = concat(
        lit(template.opening),
        "role",
        lit(template.after_role),
        body,
        lit(template.separator),
    )
    running_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy(_SORT_KEYS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(length(rendered)).over(running_window) - len(template.separator)
    spans_df = messages_df.dropDuplicates([*_PART_KEYS, *_SORT_KEYS]).withColumns(
        {
            "rendered": rendered,
            "span": struct((end - length(body)).alias("start"), end.alias("end")),
        }
    )
    trained_span = when(col("role") == template.trained_role, col("span"))
    return spans_df.groupBy(*_PART_KEYS, "copies").agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("span", "rendered")))["rendered"], ""
        ).alias("rendered"),
        sort_array(collect_list(trained_span)).alias("trained_spans"),
    )
