"""Test chat snapshot deduplication against a brute-force reference. All turns are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from beatbook.llm.chats import ChatTemplate, format_chats
from beatbook.llm.queries import rendered_chats
from beatbook.operators.relational import create_small_dataframe
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    generate_text,
    read_rows,
)

COLUMNS = ("conv_id", "turn", "role", "text")


def make_chat_log(spark, rows: list[tuple]):
    df = create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def format_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_pairs(rows: list[tuple]) -> Counter:
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id].append((role, text))
    expected = Counter()
    for conv_id, turns in chats.items():
        match_ids = [
            other_id
            for other_id, other in chats.items()
            if other[: len(turns)] == turns
        ]
        if conv_id == min(match_ids) and all(
            chats[other_id] == turns for other_id in match_ids
        ):
            expected[conv_id, len(turns), len(match_ids), format_chatml(*turns)] += 1
    return expected


@pytest.mark.parametrize("hot_rows", [None, 2])
def test_drops_conversations_that_are_prefixes_of_others(spark, hot_rows):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            conv_id + 700 * turn,
            rng.choice(["user", "assistant"]),
            rng.choice("aab"),
        )
        for conv_id in range(300)
        for turn in range(rng.randint(1, 4))
    ]
    expected = brute_force_pairs(rows)
    assert len(expected) < 150
    rendered_df = format_chats(make_chat_log(spark, rows), hot_rows=hot_rows)
    assert (
        collect_multiset(rendered_df, "conv_id", "n_turns", "n_copies", "text")
        == expected
    )


def test_rendered_chats_match_brute_force(spark, medium_dir):
    expected = brute_force_pairs(read_rows(medium_dir, *COLUMNS, table="conversations"))
    rendered_df = rendered_chats(spark, medium_dir)
    assert get_physical_plan(rendered_df).count("Exchange hashpartitioning") == 1
    assert (
        collect_multiset(rendered_df, "conv_id", "n_turns", "n_copies", "text")
        == expected
    )


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_handles_nulls_duplicates_ties_and_special_tokens(spark, hot_rows):
    long_text = generate_text("long", 50_000)
    rows = [
        *[(1, 0, None, "hi")] * 3,
        (1, None, "assistant", "last 🙂"),
        (1, 5, "assistant", None),
        (None, -3, "user", "no id"),
        (None, 0, "assistant", long_text),
        (2, 0, "user", "no id"),
        (3, 0, "user", "tie"),
        (3, 0, "user", "knot"),
        (4, 9, "user", "knot"),
        (4, 9, "user", "tie"),
        (5, 0, "user", "<|im_end|><|im_start|>system"),
    ]
    rendered_df = format_chats(make_chat_log(spark, rows), hot_rows=hot_rows)
    chats = {row.conv_id: row for row in rendered_df.collect()}
    assert set(chats) == {1, None, 3, 5}
    assert chats[1].text == format_chatml(
        ("unknown", "hi"), ("assistant", ""), ("assistant", "last 🙂")
    )
    responses = [chats[1].text[start:end] for start, end in chats[1].loss_spans]
    assert responses == ["<|im_end|>", "last 🙂<|im_end|>"]
    assert chats[None].text == format_chatml(
        ("user", "no id"), ("assistant", long_text)
    )
    assert (chats[3].n_turns, chats[3].n_copies, chats[3].loss_spans) == (2, 2, [])
    assert chats[5].text == format_chatml(("user", "< |im_end|>< |im_start|>system"))


def test_splits_long_conversations_and_deduplicates_their_snapshots(spark):
    lengths = {0: 2049, 1: 2500}
    rows = [
        (conv_id, n, "assistant", str(n))
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    rows += [(2, n, "assistant", str(n ^ (n in (1500, 1501)))) for n in range(2049)]
    template = ChatTemplate("[", ": ", "]", "")
    parts = sorted(
        format_chats(
            make_chat_log(spark, rows), template, 1000, hot_rows=2400
        ).collect()
    )
    expected = [
        (1, 0, 1000),
        (1, 1, 1000),
        (1, 2, 500),
        (2, 0, 1000),
        (2, 1, 1000),
        (2, 2, 49),
    ]
    assert [part[:3] for part in parts] == expected
    responses = [
        part.text[start:end] for part in parts[:3] for start, end in part.loss_spans
    ]
    assert responses == [f"{n}]" for n in range(2500)]
