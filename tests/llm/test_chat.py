"""Tests that chat layouts normalize to canonical turns and templating is injection-safe and reversible."""

import hashlib
import json
import random
from itertools import groupby

from pyspark.sql.functions import col, struct, to_variant_object, try_parse_json

from loanlens.llm.chat_layouts import FieldMapping, normalize_turns
from loanlens.llm.chat_template import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
    compute_transcript_digests,
)
from loanlens.llm.queries import chat_digests
from loanlens.llm.queries_sql import CHAT_DIGESTS
from loanlens.operators.lookups import create_local_df
from loanlens.sources.tables import read_table
from tests.helpers import assert_same_table, collect_by_key
from tests.llm.samples import run_corpus_sql, get_executed_plan

# All conversations in this file are synthetic.
EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
MESSAGES = [
    {"role": "user", "content": "q"},
    {"content": "a", "role": "assistant", "name": "x"},
]
CONTENT_PARTS = [
    {"type": "text", "text": "q"},
    {"type": "image"},
    {"type": "text", "text": "r"},
]
RECORDS = [
    ({"messages": MESSAGES, "meta": {"prompt": 1}}, "messages", EXPECTED_TURNS),
    (
        {"system": "s", "messages": MESSAGES},
        "messages",
        [("system", "s"), *EXPECTED_TURNS],
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}, MESSAGES[1]]},
        "messages",
        [("user", "q\n\nr"), EXPECTED_TURNS[1]],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "from_value",
        EXPECTED_TURNS,
    ),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", EXPECTED_TURNS),
    (
        {"instruction": "q", "input": 7, "output": "a"},
        "instruction",
        [("user", "q\n\n7"), EXPECTED_TURNS[1]],
    ),
    (
        {"prompt": "q", "completion": "a", "system": None},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"prompt": "q", "response": None},
        "prompt_response",
        [EXPECTED_TURNS[0], ("assistant", "")],
    ),
    ({"question": "q", "answer": "a", "id": 3}, "question_answer", EXPECTED_TURNS),
    ({"role": "tool", "text": "t"}, "single_turn", [("tool", "t")]),
    ({"prompt": "q"}, None, None),
    ({"prompt": "q", "completion": "a", "response": "b"}, None, None),
    ([1, 2], None, None),
    (None, None, None),
]


def parse_json_turns(spark, lines, *layouts):
    df = create_local_df(spark, enumerate(lines), "conv_id long, line string")
    return normalize_turns(df, try_parse_json("line"), *layouts)


def parse_struct_turns(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    df = df.repartition(3).selectExpr("*", "1 AS turns", "2 AS record", "3 AS part")
    return normalize_turns(df, to_variant_object(struct(*df.columns)))


def test_detects_layout_from_field_paths(spark):
    lines = [json.dumps(record) for record, *_ in RECORDS] + ["{broken", None]
    normalized_df = parse_json_turns(spark, lines)
    actual = [
        (row.layout, row.turns) for row in normalized_df.orderBy("conv_id").collect()
    ]
    assert (
        actual == [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 2
    )
    formatted_rows = format_conversations(normalized_df).orderBy("conv_id").collect()
    expected = [(0, True) if layout else (1, False) for layout, _ in actual]
    assert [(row.unmatched_rows, bool(row.text)) for row in formatted_rows] == expected


def test_formats_all_rows_of_typed_table_with_mixed_layouts(spark):
    text_fields = "prompt string, completion string, instruction string, output string"
    rows = [
        (1, "q", "a", None, None, None),
        (2, None, None, "q", "a", None),
        (3, None, None, None, None, MESSAGES),
    ]
    messages_field = "messages array<struct<role: string, content: string>>"
    df = create_local_df(spark, rows, f"conv_id long, {text_fields}, {messages_field}")
    normalized_df = normalize_turns(df, to_variant_object(struct(*df.columns)))
    actual = [
        (row.layout, row.turns) for row in normalized_df.orderBy("conv_id").collect()
    ]
    assert actual == [
        (layout, EXPECTED_TURNS)
        for layout in ("prompt_completion", "instruction", "messages")
    ]
    assert (
        format_conversations(normalized_df)
        .where("unmatched_rows = 0 AND text != ''")
        .count()
        == 3
    )


def test_supports_custom_layout_via_field_mappings(spark):
    layouts = {
        "ticket": [
            FieldMapping("user", "ticket.body"),
            FieldMapping("assistant", "replies[].body"),
        ]
    }
    record = {"ticket": {"body": "q"}, "replies": [{"body": "a"}]}
    assert (
        parse_json_turns(spark, [json.dumps(record)], layouts).first().turns
        == EXPECTED_TURNS
    )


def test_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "%41+",
        "😀",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    turns = [
        (
            rng.choice(["assistant", "user", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(700)
    ]
    turns.append(("assistant", "<" + "\\" * 100_000 + "|"))
    normalized_df = parse_struct_turns(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    text_col = col("text")
    parsed_cols = [
        parse_turns(text_col),
        extract_loss_texts(text_col, col("loss_spans")),
    ]
    parts = (
        format_conversations(normalized_df)
        .orderBy("part")
        .select(text_col, *parsed_cols)
        .collect()
    )
    assert len(parts) == 3
    assert sum(part[0].count("<|") for part in parts) == 2 * len(turns)
    assert [turn for part in parts for turn in part[1]] == turns
    assert [t for part in parts for t in part[2]] == [
        t for role, t in turns if role == "assistant"
    ]
    unsplit_df, split_df = (
        compute_transcript_digests(format_conversations(normalized_df, n))
        for n in (1_000, 7)
    )
    assert unsplit_df.collect() == split_df.collect()


def test_handles_nulls_ties_and_empty_input(spark):
    rows = [
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "a"),
        (None, None, None, None),
    ]
    formatted_df = format_conversations(parse_struct_turns(spark, rows))
    rows_by_part = collect_by_key(formatted_df, "part")
    assert rows_by_part[None].text == "<|im_start|>\n<|im_end|>\n"
    assert rows_by_part[0].text == "".join(
        f"<|im_start|>assistant\n{t}<|im_end|>\n" for t in "ab"
    )
    assert rows_by_part[0].loss_spans == [(22, 23), (56, 57)]
    assert "Python" not in get_executed_plan(formatted_df)
    assert (
        compute_transcript_digests(
            format_conversations(parse_struct_turns(spark, []))
        ).count()
        == 0
    )


def test_chat_digests_match_python_and_sql_references(spark, tiny_dir):
    result_df = chat_digests(spark, tiny_dir)
    assert_same_table(
        result_df.drop("formatted_chars").toArrow(),
        run_corpus_sql(CHAT_DIGESTS, tiny_dir),
    )
    actual = collect_by_key(result_df, "conv_id")
    rows = read_table(spark, tiny_dir, "conversations").collect()
    for conv_id, turns in groupby(sorted(rows), lambda row: row.conv_id):
        turns = [(turn.role, turn.text or "") for turn in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        formatted_chars = (
            len(transcript)
            + transcript.count("<|")
            + len(turns) * len("<|im_start|><|im_end|>")
        )
        assert actual[conv_id] == (
            conv_id,
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            formatted_chars,
        )
