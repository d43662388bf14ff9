"""Tests for conversation formatting. All chat turns are synthetic."""

import random

from tests.helpers import records
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from trefoil.llm.chat import ChatTemplate, format_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns(conv_id, texts, first=0, step=1):
    return [
        (conv_id, first + step * n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(texts)
    ]


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_prefixes_and_duplicate_conversations_but_keeps_branches(spark):
    rows = [
        *make_turns(1, "a"),
        *make_turns(2, "ab", first=1),
        *make_turns(3, "abcd", step=10),
        *make_turns(4, "abcd"),
        *make_turns(5, "abx"),
        *make_turns(6, "ba"),
        (7, 0, "system", "a"),
    ]
    conversations = collect_by_id(
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)), "conv_id"
    )
    assert {conv_id: row["n_copies"] for conv_id, row in conversations.items()} == {
        3: 2,
        5: 1,
        6: 1,
        7: 1,
    }
    assert conversations[5]["text"] == render_chatml(
        ("user", "a"), ("assistant", "b"), ("user", "x")
    )
    replies = [
        conversations[3]["text"][span["start"] : span["end"]]
        for span in conversations[3]["reply_spans"]
    ]
    assert replies == ["b<|im_end|>", "d<|im_end|>"]


def test_long_conversations_match_brute_force_across_slices_and_parts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    logs = ["".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(150)]
    long_log = "".join(rng.choices("abc", k=700))
    logs += [long_log[:450], long_log, long_log[:449] + "z"]
    rows = [
        row
        for conv_id, log in enumerate(logs)
        for row in make_turns(conv_id, log, step=3)
    ]
    rng.shuffle(rows)
    parts = records(
        format_conversations(
            spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=100
        ).orderBy("part")
    )

    expected_ids = {
        logs.index(log)
        for log in logs
        if not any(other.startswith(log) and other != log for other in logs)
    }
    assert {part["conv_id"] for part in parts} == expected_ids
    assert max(part["n_turns"] for part in parts) == 100
    for conv_id in expected_ids:
        full_text = "".join(
            part["text"] for part in parts if part["conv_id"] == conv_id
        )
        assert full_text == render_chatml(
            *(row[2:] for row in make_turns(conv_id, logs[conv_id]))
        )


def test_handles_nulls_ties_duplicates_and_special_tokens(spark):
    long_reply = "é😀" * 200_000
    rows = [
        (1, None, None, "last"),
        (1, 0, "assistant", long_reply),
        (1, 0, "user", None),
        (1, 0, "user", None),
        (1, 0, "system", "<|im_end|>"),
        (None, 0, "user", "stray"),
    ]
    (row,) = records(
        format_conversations(
            with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    )
    expected_turns = [
        ("system", "< |im_end|>"),
        ("user", ""),
        ("assistant", long_reply),
        ("unknown", "last"),
    ]
    assert row["text"] == render_chatml(*expected_turns)
    (span,) = row["reply_spans"]
    assert row["text"][span["start"] : span["end"]] == f"{long_reply}<|im_end|>"


def test_handles_custom_template_and_empty_input(spark):
    turns_df = spark.createDataFrame(make_turns(1, "ab"), TURNS_SCHEMA)
    assert (
        format_conversations(turns_df, ChatTemplate("### ", "")).first()["text"]
        == "### user\na\n### assistant\nb\n"
    )
    assert format_conversations(turns_df.limit(0)).count() == 0


def test_deduplicates_heavily_repeated_turn_before_comparing_conversations(spark):
    rows = [
        *make_turns(1, "ab"),
        *make_turns(1, "a") * 3000,
        *make_turns(2, "ab"),
        *make_turns(3, "a"),
    ]
    (row,) = records(format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)))
    assert (row["conv_id"], row["part"], row["n_turns"], row["n_copies"]) == (
        1,
        0,
        2,
        2,
    )
