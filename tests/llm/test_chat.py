import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.chat import ChatTemplate, format_conversations
from tablewright.llm.tables import SCHEMAS
from tests.llm.corpus import CONFLICTING_COLUMNS, write_tables
from tests.support import make_df, tuples

SIMPLE_TEMPLATE = ChatTemplate("<", ">", ";")

# All chat turns in this file are synthetic test data.
HI = ("user", "hi")
HELLO = ("assistant", "héllo")
WHY = ("user", "why")


def make_turns_df(spark, conversations, *extra_rows):
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    turns = make_df(
        spark, SCHEMAS["conversations"], [*rows[::-1], *extra_rows]
    ).repartition(3)
    return turns.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("turns_per_row", [None, 2])
def test_only_maximal_conversations_are_rendered(spark, as_if_large, turns_per_row):
    conversations = {
        1: [HI],
        2: [HI, HELLO],
        4: [HI, HELLO, WHY, HELLO, HI],
        3: [HI, HELLO, WHY, HELLO, HI],
        5: [HI, HELLO, HI],
        6: [HELLO, HI],
        7: [("assistant", "hi")],
        8: [HI, ("assistant", "hé")],
    }
    renumbered_prefix = [(9, 11, *HI), (9, 20, *HELLO), (9, 21, *WHY)]
    turns = make_turns_df(spark, conversations, *renumbered_prefix)
    rendered = {}
    for conv_id, _, _, text, _ in tuples(
        format_conversations(turns, SIMPLE_TEMPLATE, turns_per_row)
    ):
        rendered[conv_id] = rendered.get(conv_id, "") + text
    assert rendered == {
        conv_id: "".join(f"<{role}>{text};" for role, text in conversations[conv_id])
        for conv_id in (3, 5, 6, 7, 8)
    }


def test_trained_spans_cover_only_assistant_messages(spark):
    long_reply = ("assistant", "😀" * 200_000)
    (row,) = format_conversations(
        make_turns_df(spark, {1: [HI, HELLO, WHY, long_reply]})
    ).collect()
    assert row.text.startswith(
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhéllo"
    )
    span_texts = [
        row.text[start : start + length] for start, length in row.trained_spans
    ]
    assert (row.n_turns, span_texts) == (
        4,
        ["héllo<|im_end|>\n", long_reply[1] + "<|im_end|>\n"],
    )


def test_handles_nulls_tied_turns_and_duplicate_rows(spark):
    edge_cases = [
        (1, 0, *HI),
        (None, 0, *WHY),
        (2, None, None, None),
        (3, 5, *WHY),
        (3, 5, *HELLO),
    ]
    turns = make_turns_df(
        spark, {1: [HI, HELLO]}, *edge_cases, (4, 0, *HELLO), (4, 0, *WHY)
    )
    rendered = dict(
        tuples(format_conversations(turns, SIMPLE_TEMPLATE), "conv_id", "text")
    )
    assert rendered.pop(3) in (
        "<user>why;<assistant>héllo;",
        "<assistant>héllo;<user>why;",
    )
    assert rendered == {1: "<user>hi;<assistant>héllo;", 2: "<unknown>;"}


def test_splits_by_turn_count_and_keeps_reply_with_prompt(spark):
    messages = [("system", "go"), HI, HELLO, WHY, HELLO, HI]
    turn_numbers = [0, 4095, 4096, 10_000, 20_000, 2**40]
    turns = make_turns_df(
        spark,
        {},
        *((1, n, *msg) for n, msg in zip(turn_numbers, messages, strict=True)),
    )
    assert tuples(format_conversations(turns), "part", "n_turns") == [(0, 6)]
    split = format_conversations(turns, turns_per_row=2)
    assert tuples(split, "part", "n_turns") == [(0, 3), (1, 2), (2, 1)]


def test_snapshot_deduplication_matches_brute_force(spark, tmp_path):
    rng = random.Random(5)
    chats = [rng.choices([HI, HELLO, WHY], k=rng.randint(1, 7)) for _ in range(40)]
    snapshots = [chat[:end] for chat in chats for end in range(1, len(chat) + 1)]
    rng.shuffle(snapshots)
    rows = [
        (i, 3000 * n, *msg)
        for i, chat in enumerate(snapshots)
        for n, msg in enumerate(chat)
    ]
    expected = [
        (i, "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat))
        for i, chat in enumerate(snapshots)
        if snapshots.index(chat) == i
        and not any(o[: len(chat)] == chat != o for o in snapshots)
    ]
    result = queries.maximal_conversations(
        spark, write_tables(spark, tmp_path, conversations=rows)
    )
    assert tuples(result, "conv_id", "text") == expected and len(expected) < len(chats)
