"""Tests for chat snapshot deduplication and rendering against a brute-force reference. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import chat, queries
from tests.support import bag

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_chats(rows):
    """Map each maximal conversation's ID to its copy count and rendered text."""
    turns_by_id = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        turns_by_id[conv_id].append((role, text))
    chats = {}
    for conv_id, turns in turns_by_id.items():
        copy_ids = [
            other_id for other_id in turns_by_id if turns_by_id[other_id] == turns
        ]
        if conv_id == min(copy_ids) and not any(
            other[: len(turns)] == turns != other for other in turns_by_id.values()
        ):
            chats[conv_id] = len(copy_ids), "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
    return chats


def reassemble_chats(result_df):
    chats = {}
    for row in sorted(result_df.collect()):
        chats[row.conv_id] = (
            row.copies,
            chats.get(row.conv_id, (0, ""))[1] + row.rendered,
        )
    return chats


def test_sample_conversations_match_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "conversations").collect()
    assert reassemble_chats(queries.maximal_chats(spark, sample_dir)) == expected_chats(
        rows
    )


@pytest.mark.parametrize("turns_per_part", [3, chat.TURNS_PER_PART])
def test_snapshots_and_branches_match_brute_force(spark, turns_per_part, as_if_large):
    rng = random.Random(0)
    rows = [
        (conv_id, turn, *rng.choice([("user", "a"), ("assistant", "a"), ("user", "b")]))
        for conv_id in range(250)
        for turn in sorted(rng.sample(range(-3, 12), rng.randint(1, 4)))
    ]
    expected = expected_chats(rows)
    assert len(expected) < 100 and max(expected.values())[0] > 1
    turns_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    assert (
        reassemble_chats(
            chat.format_conversations(turns_df, turns_per_part=turns_per_part)
        )
        == expected
    )


def test_handles_edge_case_turns(spark):
    long_text = "é🙂" * 200_000
    rows = [
        *[
            (1, 0, "user", "hi"),
            (1, 1, "assistant", long_text),
            (1, 2, None, None),
            (1, 3, "assistant", ""),
        ]
        * 2,
        *[(2, 0, "user", "hi"), (2, 1, "assistant", long_text)],
        *[(3, 0, "user", "x"), (3, None, "system", "s"), (3, 0, "user", "y")],
        *[(4, 0, "user", "y"), (4, 0, "user", "x"), (4, None, "system", "s")],
        (None, 0, "user", "belongs nowhere"),
    ]
    clashing_columns = dict.fromkeys(["part", "digest", "copies"], lit(9))
    turns_df = (
        spark.createDataFrame(rows, SCHEMA).coalesce(2).withColumns(clashing_columns)
    )
    first, tied = sorted(
        chat.format_conversations(
            turns_df, chat.ChatTemplate("[", "] ", "#", "|")
        ).collect()
    )
    assert first[:5] == (
        1,
        0,
        1,
        4,
        f"[user] hi#|[assistant] {long_text}#|[unknown] #|[assistant] #|",
    )
    assert [first.rendered[start:end] for start, end in first.trained_spans] == [
        f"{long_text}#",
        "#",
    ]
    assert (
        tied[:4] == (3, 0, 2, 3)
        and tied.rendered.startswith("[system] s#|")
        and tied.trained_spans == []
    )


def test_empty_input_returns_no_chats(spark):
    assert not bag(
        chat.format_conversations(spark.createDataFrame([], SCHEMA).limit(0))
    )
