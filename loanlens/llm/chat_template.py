"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. To prevent
special-token injection, a backslash is inserted between ``<`` and ``|`` in the text, even if
backslashes already separate them. The escaping is reversible and leaves all other text unchanged.
"""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from loanlens.llm.expressions import prefix_scan, trim_array

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _render_turn(turn: Column) -> Column:
    header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
    return struct(
        concat(header, escape(turn["text"]), lit(TURN_END)).alias("text"),
        when(turn["role"] == LOSS_ROLE, length(header)).alias("learned_from"),
    )


def _loss_span(turn: Column, end: Column) -> Column:
    start = end - length(turn["text"]) + turn["learned_from"]
    return struct(start.alias("start"), (end - len(TURN_END)).alias("end"))


def format_conversations(turns_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render canonical turns as ``conv_id``, ``part``, formatted ``text`` and ``loss_spans``.

    Conversations are split into parts of ``turns_per_part`` turn numbers, so a very long one is
    never collected into a single row; concatenating the parts in order gives the full text. A loss
    span is the code point range (zero-based, end exclusive) of one assistant message. Null turn
    numbers sort first, rows with the same turn number are all kept and sorted by role and text,
    and rows with a null ``conv_id`` form one conversation. Rows with an unknown layout add no text
    and are counted in ``unmatched_rows``.
    """
    part = floor(col("turn") / turns_per_part).alias("part")
    matched_row = when(isnotnull("layout"), struct("turn", "turns"))
    sorted_turns = flatten(sort_array(collect_list(matched_row))["turns"])
    parts = turns_df.groupBy("conv_id", part).agg(
        transform(sorted_turns, _render_turn).alias("turns"),
        count_if(isnull("layout")).alias("unmatched_rows"),
    )
    end_offsets = prefix_scan(
        transform("turns.text", lambda text: length(text)), operator.add
    )
    spans = F.filter(
        zip_with("turns", end_offsets, _loss_span),
        lambda span: span["start"].isNotNull(),
    )
    text = array_join("turns.text", "").alias("text")
    return parts.select(
        "conv_id", "part", text, spans.alias("loss_spans"), "unmatched_rows"
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        content = unescape(substr(turn, length(header) + 2))
        return struct(role.alias("role"), content.alias("text"))

    return transform(trim_array(split(text, re.escape(TURN_END)), last=1), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def compute_transcript_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute audit counts and hashes of each conversation's turns and loss mask.

    All values are parsed from the formatted text and its spans. SHA-256 digests cannot be merged,
    so unlike formatting, this report collects all parts of a conversation into a single row.
    """
    text, newline = col("text"), lit("\n")
    turn_texts = transform(
        parse_turns(text),
        lambda turn: concat(turn["role"], newline, turn["text"], newline),
    )
    loss_texts = extract_loss_texts(text, col("loss_spans"))
    parsed_part = struct("part", turn_texts.alias("said"), loss_texts.alias("learned"))
    conversations = formatted_df.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_part)).alias("parts"),
        F.sum(length(text)).alias("formatted_chars"),
    )
    turns = flatten("parts.said")
    full_loss_text = array_join(flatten("parts.learned"), "")
    return conversations.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        length(full_loss_text).cast("long").alias("loss_chars"),
        sha2(full_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
