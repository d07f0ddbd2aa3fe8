"""Convert chat logs to training text using only DataFrame operations.

A chat service logs the full history with every request, so one conversation appears as many
snapshots, each a prefix of the next. Training on all of them would overrepresent the early turns.
A rolling hash identifies each prefix, and an anti-join drops conversations that prefix another.

A regular conversation is processed in one task, so its text is shuffled once. A hot conversation
(one with a large share of all rows) is split into blocks to avoid skew, with the same result.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    lit,
    replace,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from beatbook.llm.frames import spread_join, text_or_empty, with_prefix_sums
from beatbook.operators.skew import HotKeys
from beatbook.sources.folders import Materializer, scratch_table, workspace

ASSISTANT = "assistant"
UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 1024

# Prefix sums for hot conversations are computed in blocks of 1,024 turns.
_BLOCK_SHIFT = 10

_TURN_KEYS = ("conversation", "place")


class ChatTemplate(NamedTuple):
    """Delimiters that open a turn, separate role from text, and close it. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    hot_rows: int | None = None,
) -> DataFrame:
    """Deduplicate and render conversations, dropping any that are a prefix of another.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by
    role and text in ``turn`` order; the turn numbers themselves may differ and have gaps. Among
    duplicates, the smallest ``conv_id`` is kept. Each retained conversation produces one row per
    ``turns_per_part`` turns (almost always a single row), with:

    - ``conv_id``, ``part`` (zero-based), the part's ``n_turns`` and the conversation's ``n_copies``;
    - ``text``, with any template delimiters inside a turn escaped by inserting a space;
    - ``loss_spans``, the ``start`` and ``end`` (zero-based code points, end exclusive) of each
      assistant response, including the closing delimiter.

    Null text is treated as empty, long text is not truncated, and a null role becomes "unknown".
    Duplicate rows count once. Distinct turns with the same number are all kept, ordered by hash,
    and null turn numbers sort last. Turns with a null ``conv_id`` form one conversation. Empty
    input produces empty output. Other columns are ignored.
    """
    hot_keys = [
        key for key, _ in HotKeys.find(turns, "conv_id", hot_rows=hot_rows).lanes
    ]
    is_hot = xxhash64("conv_id").isin(hot_keys)
    regular_df = _with_turn_keys(turns.filter(~is_hot))
    hot_df = _with_turn_keys(turns.filter(is_hot))

    with workspace(turns.sparkSession, "chats") as materialize:
        prefixes_df = _with_prefix_hashes(
            _number_turns_in_one_task(regular_df.select(*_TURN_KEYS)), blocks=[]
        )
        if hot_keys:
            numbered_df = scratch_table(
                _number_turns_in_blocks(hot_df.select(*_TURN_KEYS), materialize),
                "turns",
            )
            prefixes_df = prefixes_df.unionByName(
                _with_prefix_hashes(numbered_df, blocks=["block"])
            )
        maximal_df = scratch_table(
            _find_maximal_conversations(materialize(prefixes_df)), "conversations"
        )

    render = partial(
        _render_conversations, template=template, turns_per_part=turns_per_part
    )
    rendered_df = render(
        _number_turns_in_one_task(regular_df).join(maximal_df, "conversation")
    )
    if hot_keys:
        hot_positions_df = spread_join(
            numbered_df, maximal_df, "conversation", ["position"]
        )
        return rendered_df.union(
            render(hot_df.distinct().join(hot_positions_df, list(_TURN_KEYS)))
        )
    return rendered_df


def _with_turn_keys(turns: DataFrame) -> DataFrame:
    """Select ``role`` and ``text`` with a ``conversation`` group key and a ``place`` sort key."""
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    digest = unhex(sha2(concat(sha2(role, 256), text_or_empty()), 256))
    sort_key = struct(isnull("turn").alias("late"), "turn", digest.alias("digest"))
    return turns.select(
        struct("conv_id").alias("conversation"),
        sort_key.alias("place"),
        role.alias("role"),
        text_or_empty(),
    )


def _number_turns_in_one_task(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and assign each a consecutive ``position`` within its conversation."""
    deduped_df = turns.repartition("conversation").distinct()
    return with_prefix_sums(
        deduped_df, ["conversation"], [], ["place"], position=lit(1)
    )


def _number_turns_in_blocks(turns: DataFrame, materialize: Materializer) -> DataFrame:
    """Deduplicate and number turns, bucketing by turn range, then by turn and hash prefix."""
    blocks = {
        "stretch": expr(
            f"struct(place.late, shiftright(place.turn, {_BLOCK_SHIFT}) AS n)"
        ),
        "ties": expr("struct(place.turn, left(hex(place.digest), 3) AS lot)"),
    }
    deduped_df = materialize(turns.distinct()).withColumns(blocks)
    numbered_df = with_prefix_sums(
        deduped_df, ["conversation"], [*blocks], ["place"], position=lit(1)
    )
    return numbered_df.drop(*blocks)


def _with_prefix_hashes(numbered_df: DataFrame, blocks: list[str]) -> DataFrame:
    """Return ``conversation`` and the prefix length and hash ``before`` and ``after`` each turn.

    A prefix hash is the sum of 128-bit hashes of each turn's content and position. The rolling
    hash is additive, so blocks of turns can be summed independently.
    """
    hash_halves = {
        name: xxhash64("position", substring("place.digest", start, 16)).cast(
            "decimal(20, 0)"
        )
        for name, start in {"high": 1, "low": 17}.items()
    }
    blocked_df = numbered_df.withColumn("block", shiftright("position", _BLOCK_SHIFT))
    prefix_sums_df = with_prefix_sums(
        blocked_df, ["conversation"], blocks, ["position"], **hash_halves
    )

    def build_prefix_key(include_current: int) -> Column:
        sums = (
            (col(name) + include_current * half).alias(name)
            for name, half in hash_halves.items()
        )
        return struct((col("position") + include_current).alias("length"), *sums)

    return prefix_sums_df.select(
        "conversation",
        build_prefix_key(0).alias("before"),
        build_prefix_key(1).alias("after"),
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return each distinct ``conversation`` that is not a prefix of another, with ``n_copies``."""
    proper_prefixes_df = (
        prefixes_df.filter("before.length > 0").selectExpr("before AS whole").distinct()
    )
    full_hashes_df = prefixes_df.groupBy("conversation").agg(
        F.max("after").alias("whole")
    )
    deduped_df = full_hashes_df.groupBy("whole").agg(
        struct(F.min("conversation.conv_id").alias("conv_id")).alias("conversation"),
        count("*").alias("n_copies"),
    )
    return deduped_df.join(proper_prefixes_df, "whole", "left_anti").drop("whole")


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    part = expr(f"position DIV {turns_per_part} AS part")
    grouped = turns.groupBy("conversation", part, "n_copies")
    parts_df = grouped.agg(
        sort_array(collect_list(_format_turn(template))).alias("turns")
    )
    return parts_df.select(
        "conversation.conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join(col("turns.text"), "").alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def _format_turn(template: ChatTemplate) -> Column:
    """Build a struct of a turn's ``position``, rendered ``text`` and assistant response offset."""

    def escape_delimiters(name: str) -> Column:
        text = col(name)
        for delimiter in (template.opening, template.closing):
            if len(delimiter.strip()) > 1:
                text = replace(
                    text, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}")
                )
        return text

    header = concat(
        lit(template.opening), escape_delimiters("role"), lit(template.after_role)
    )
    text = concat(
        header, escape_delimiters("text"), lit(template.closing + template.after_turn)
    )
    response_offset = when(col("role") == ASSISTANT, F.length(header))
    return struct("position", text.alias("text"), response_offset.alias("answer_at"))


def _loss_spans(template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(turn["text"])
        start = acc["length"] + turn["answer_at"]
        end = length - len(template.after_turn)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(start.isNotNull(), extended_spans).otherwise(acc["spans"])
        return struct(length.alias("length"), spans.alias("spans"))

    empty_spans = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"
    initial_state = expr(f"struct(0L AS length, {empty_spans} AS spans)")
    return aggregate("turns", initial_state, add_turn)["spans"]
